"""S3-compatible object stores through Hadoop's S3A connector.

The endpoint and keys come from the standard AWS environment variables and
never from code. The connector jar (``hadoop-aws``) must be on the classpath;
every reader and writer in this package takes a URI, so ``s3a://bucket/...``
works wherever a path does.
"""

from __future__ import annotations

import os
from collections.abc import Mapping


def s3a_settings(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Session settings for S3A from ``AWS_ENDPOINT_URL``, ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY``."""
    env = os.environ if env is None else env
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.fast.upload": "true",
    }
    endpoint = env.get("AWS_ENDPOINT_URL")
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
        conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(endpoint.startswith("https")).lower()
    if env.get("AWS_ACCESS_KEY_ID") and env.get("AWS_SECRET_ACCESS_KEY"):
        conf["spark.hadoop.fs.s3a.access.key"] = env["AWS_ACCESS_KEY_ID"]
        conf["spark.hadoop.fs.s3a.secret.key"] = env["AWS_SECRET_ACCESS_KEY"]
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
        )
    return conf


def store_uri(bucket: str, *parts: str) -> str:
    return "/".join([f"s3a://{bucket.strip('/')}", *[p.strip("/") for p in parts]])
