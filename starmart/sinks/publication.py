"""Publishing several tables as one version.

Every version has a folder of its own. A small pointer file names it once all its
tables are written; readers follow the pointer with the highest number, so they
see the tables of one version, never a mix and never a gap. Earlier versions
stay for readers that have begun with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from starmart.sinks import fs


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make that folder the published version; returns it.

    If ``write`` fails, the earlier version stays published. One job at a time
    may publish to ``root``.
    """
    root = root.rstrip("/")
    version = f"versions/{uuid.uuid4().hex[:12]}"
    write(f"{root}/{version}")
    pointers = [n for n in fs.list_names(spark, f"{root}/pointers") if n.isdigit()]
    number = int(pointers[-1]) + 1 if pointers else 1
    fs.write_text_whole(spark, f"{root}/pointers/{number:012d}", version)
    return f"{root}/{version}"


def published(spark: SparkSession, root: str) -> str:
    """The folder of the published version, which holds each table under its name."""
    root = root.rstrip("/")
    pointers = [n for n in fs.list_names(spark, f"{root}/pointers") if n.isdigit()]
    if not pointers:
        raise FileNotFoundError(f"nothing is published at {root}")
    return f"{root}/{fs.read_text(spark, f'{root}/pointers/{pointers[-1]}')}"
