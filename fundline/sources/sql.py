"""Parameterised query text: environment placeholders and named parameters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.\-]+$")
ENV_PLACEHOLDERS = ("[ENV]", "{ENV}")


def render_env_placeholders(text: str, env: str) -> str:
    """Replace ``[ENV]`` and ``{ENV}`` with the environment name.

    The value lands inside query text, so only plain names are accepted; values of
    data belong in named parameters (``spark.sql(text, args={...})``) instead.
    """
    if not _SAFE_VALUE.match(env):
        raise ValueError(f"environment name {env!r} is not a plain name")
    for token in ENV_PLACEHOLDERS:
        text = text.replace(token, env)
    return text


def run_query_text(spark: SparkSession, text: str, env: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run query text after placeholder substitution; ``frames`` are referenced as ``{name}``."""
    return spark.sql(render_env_placeholders(text, env), args=args, **frames)


def read_query_file(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()
