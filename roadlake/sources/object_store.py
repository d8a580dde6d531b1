"""S3-compatible object-store access for lake paths.

``ObjectStore`` holds an endpoint, a bucket, static keys and the path-style
flag.  ``session_options()`` gives the ``spark.hadoop.fs.s3a.*`` settings for
a session builder or ``spark-submit``; ``apply(spark)`` sets the same keys on
a running session, where every reader and writer picks them up.  Connections are
encrypted unless the endpoint says ``http://`` or ``ssl`` is off.  Lake paths
are ``<bucket>/data/<topic>`` and checkpoints ``<bucket>/checkpoints/<topic>``.

Keys come from arguments or from ``AWS_ACCESS_KEY_ID`` /
``AWS_SECRET_ACCESS_KEY``; they are never part of ``repr``, logs or errors.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    bucket: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = False
    ssl: bool | None = None

    @classmethod
    def from_env(cls, bucket: str, endpoint: str | None = None, path_style: bool = False) -> "ObjectStore":
        return cls(
            bucket=bucket,
            endpoint=endpoint,
            access_key=os.environ.get("AWS_ACCESS_KEY_ID"),
            secret_key=os.environ.get("AWS_SECRET_ACCESS_KEY"),
            path_style=path_style,
        )

    @property
    def root(self) -> str:
        if ":" in self.bucket or self.bucket.startswith("/"):
            return self.bucket.rstrip("/")
        return f"s3a://{self.bucket.strip('/')}"

    def data_path(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def hadoop_options(self) -> dict[str, str]:
        opts = {}
        if self.access_key and self.secret_key:
            opts["fs.s3a.aws.credentials.provider"] = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
            opts["fs.s3a.access.key"] = self.access_key
            opts["fs.s3a.secret.key"] = self.secret_key
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
            secure = self.ssl if self.ssl is not None else not self.endpoint.lower().startswith("http://")
            opts["fs.s3a.connection.ssl.enabled"] = "true" if secure else "false"
        opts["fs.s3a.path.style.access"] = "true" if self.path_style else "false"
        return opts

    def session_options(self) -> dict[str, str]:
        """Settings for ``SparkSession.builder.config`` or ``spark-submit --conf``."""
        return {f"spark.hadoop.{k}": v for k, v in self.hadoop_options().items()}

    def apply(self, spark: SparkSession) -> "ObjectStore":
        """Set the store's keys on a running session for its readers and writers."""
        for k, v in self.hadoop_options().items():
            spark.conf.set(k, v)
        return self

    def __str__(self) -> str:
        return f"ObjectStore(root={self.root}, endpoint={self.endpoint}, path_style={self.path_style})"
