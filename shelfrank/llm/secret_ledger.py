"""Incremental secret scanning over the history of a corpus, deduplicated by content and rule.

Each document version is identified by the SHA-256 of its text, its *blob* id. A ledger caches the
findings per blob and rule version. A run scans only the pairs missing from the ledger, then joins
the findings back to every row in which the blob occurs.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from shelfrank.llm.frames import attach, stored
from shelfrank.llm.words import text_chunks
from shelfrank.sources.files import Location
from shelfrank.sources.scratch import use_low_resource_conf, scratch_scope

_FINDING_TYPE = pa.struct(
    [("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule string, start long, end long>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Finds leftmost, non-overlapping matches and skips those whose capture ``group`` is shorter than
    ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key", r"-----BEGIN ([A-Z ]*PRIVATE KEY-----)[\w\s+/=]*(-----END \1)?"
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)


def blob_id() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


class BlobLedger:
    """An append-only Parquet table of scan results. Stores offsets, never the secrets themselves.

    Each row is a self-contained result for one blob, so interrupted or concurrent runs leave the
    ledger valid.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self._folder = Location(spark, path)
        self._rules = {rule.version: rule for rule in rules}
        self._folder.make_folder()

    def scan(self, doc_versions: DataFrame) -> DataFrame:
        """Update the ledger and add a ``findings`` column to ``doc_versions``.

        Reads ``doc_id`` and ``text``; other columns, such as a path or a revision, pass through.
        Findings are (kind, start, end) with code point offsets, ordered by start and then by rule.
        Null text is treated as empty. Duplicate rows and rows with null or duplicate ids all
        receive their findings.
        """
        self.update(doc_versions)
        return attach(doc_versions, {"blob": blob_id()}, self._findings()).withColumn(
            "findings", coalesce("findings", array())
        )

    def update(self, doc_versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        spark = doc_versions.sparkSession
        # Pick one representative document per blob to keep its duplicates out of the scan task.
        doc_hash = xxhash64("doc_id").alias("holder")
        texts = doc_versions.select(
            blob_id().alias("blob"), doc_hash, col("text").cast("string")
        )
        seen = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        unseen = array_except(self._versions(), coalesce("seen", array())).alias(
            "rules"
        )
        blobs = texts.groupBy("blob").agg(F.min("holder").alias("holder"))
        blobs = blobs.join(seen, "blob", "left")
        with scratch_scope(spark), use_low_resource_conf(spark):
            pending = stored(
                blobs.select("blob", "holder", unseen).filter("size(rules) > 0"), "new"
            )
            n_pairs = pending.agg(F.sum(size("rules"))).first()[0] or 0
            if n_pairs:
                to_scan = texts.join(pending, ["blob", "holder"]).dropDuplicates(
                    ["blob", "holder"]
                )
                entries = to_scan.mapInArrow(
                    partial(_scan_blobs, rules=self._rules), _LEDGER_SCHEMA
                )
                entries.write.mode("append").parquet(str(self._folder))
        return n_pairs

    def _entries(self) -> DataFrame:
        return self._folder.spark.read.schema(_LEDGER_SCHEMA).parquet(str(self._folder))

    def _versions(self) -> Column:
        return lit(list(self._rules)).cast("array<string>")

    def _findings(self) -> DataFrame:
        """Return findings per blob for the current rule versions, omitting blobs with none."""
        kinds = lit([rule.kind for rule in self._rules.values()]).cast("array<string>")
        exploded = self._entries().select("blob", inline("findings"))
        exploded = exploded.withColumn(
            "rank", array_position(self._versions(), col("rule"))
        )
        sorted_findings = array_sort(collect_set(struct("start", "rank", "end")))

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding["rank"].cast("int")).alias("kind")
            return struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        findings = transform(sorted_findings, resolve_kind).alias("findings")
        return stored(
            exploded.filter("rank > 0").groupBy("blob").agg(findings), "findings"
        )


def _scan_blobs(
    batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        findings = [
            [
                (version, *span)
                for version in versions
                for span in rules[version].spans(text or "")
            ]
            for text, versions in zip(
                batch["text"].to_pylist(), batch["rules"].to_pylist()
            )
        ]
        entries = batch.select(["blob", "rules"])
        yield entries.append_column(
            "findings", pa.array(findings, pa.list_(_FINDING_TYPE))
        )
