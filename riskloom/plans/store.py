"""Output folders for jobs whose results are reused by later jobs.

A job's outputs live under the shared folder in a directory named after a
fingerprint of its input files (paths, lengths and modification times) and
parameters. A ``_COMPLETE`` marker is written last, so a reader never sees a
half-written output and a rerun after a failure simply starts again.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import SparkSession

from riskloom.session import list_files, read_text, stable_path, write_text
from riskloom.sources.tables import table_path

MARKER = "_COMPLETE"


def _code_version() -> str:
    """Hash of this package's source, so outputs of older code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def fingerprint(spark: SparkSession, base_dir: str, tables: list[str], params: dict) -> str:
    """Hash of every input file's path, length and modification time, the parameters and the code."""
    parts = {"params": params, "code": CODE_VERSION,
             "tables": {t: list_files(spark, table_path(base_dir, t)) for t in tables}}
    blob = json.dumps(parts, sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:20]


def job_dir(spark: SparkSession, job: str, base_dir: str, tables: list[str], params: dict) -> str:
    return stable_path(spark, job, fingerprint(spark, base_dir, tables, params))


def is_complete(spark: SparkSession, out_dir: str) -> bool:
    return completion_info(spark, out_dir).get("complete", False)


def mark_complete(spark: SparkSession, out_dir: str, info: dict | None = None) -> None:
    write_text(spark, f"{out_dir}/{MARKER}",
               json.dumps({**(info or {}), "complete": True}, sort_keys=True, default=str))


def completion_info(spark: SparkSession, out_dir: str) -> dict:
    text = read_text(spark, f"{out_dir}/{MARKER}")
    return json.loads(text) if text else {}
