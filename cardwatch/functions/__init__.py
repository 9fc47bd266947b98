"""Column expressions: message text, strict JSON reading and JSON writing."""
