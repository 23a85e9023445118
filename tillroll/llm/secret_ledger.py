"""Incrementally scan all versions of all texts for secrets, applying each rule to the same content only once.

Each text is a content-addressed blob keyed by its SHA-256. A ledger table records which rule versions have scanned
each blob, and their findings. A run scans only the missing (blob, rule version) pairs, commits them, and joins the
findings back to every path with that blob. A new crawl scans only new content, and a rule change reruns only that rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.batches import Columns, map_batches, with_computed_columns
from tillroll.llm.corpus import (
    PassthroughColumns,
    attach,
    join_one_row_per_key,
    read_corpus,
    text_bytes,
)
from tillroll.llm.words import replace_spans
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse

LEDGER_TABLE = "secrets.ledger"
_LEDGER_SCHEMA = "blob binary, rules array<long>, findings array<struct<rule: long, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> int:
        """Hash of every field that affects the findings, so the version never needs a manual bump."""
        definition = repr((self.kind, self.pattern, self.group, self.min_chars))
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_chars
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Match through the key's END line or, if the key was truncated, through its last Base64 line.
_PRIVATE_KEY_BODY_PATTERN = (
    r"(?:[^-]|-(?!----))*+-----END [A-Z ]{0,32}-----|(?:\s++[A-Za-z0-9+/=]{20,}+)++"
)
# Published token formats for GitHub (two), GitLab, Slack, Stripe and Google.
_SERVICE_TOKEN_PATTERNS = (
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-\d+-[\w-]{10,}",
    r"sk_live_[A-Za-z0-9]{24,}",
    r"AIza[\w-]{35}",
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----(?:{_PRIVATE_KEY_BODY_PATTERN})",
    ),
    SecretRule("service_token", "|".join(_SERVICE_TOKEN_PATTERNS)),
    SecretRule(
        "authorization",
        r"[Aa]uthorization[\"']?: *[\"']?(?:Basic|Bearer) +[\w.~+/-]{16,}=*",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)


def scan_new_blobs(
    doc_versions: DataFrame, warehouse: Warehouse, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the warehouse's ledger, and return the new entries."""
    return _scan_new_blobs(
        doc_versions, _materialize_blob_hashes(doc_versions), warehouse, rules
    )


def find_secrets(
    doc_versions: DataFrame, warehouse: Warehouse, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column listing the findings in each row's ``text``.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by start,
    then by position in ``rules``. Only ``text`` is read: columns that identify a version, such as path and commit,
    are passed through even if null. Null text is treated as empty, and long texts are scanned in full. Duplicate
    content is scanned once, but every input row is returned. Empty input produces empty output.
    """
    blob_hashes = _materialize_blob_hashes(doc_versions)
    _scan_new_blobs(doc_versions, blob_hashes, warehouse, rules)
    rank = array_position(_rule_versions(rules), col("rule")).cast("int")
    kind = get(
        lit([rule.kind for rule in rules]).cast("array<string>"), col("rank") - 1
    )
    secrets_by_blob = (
        warehouse.read(LEDGER_TABLE)
        .select("blob", inline("findings"))
        .withColumn("rank", rank)
        .where("rank > 0")
        .groupBy(xxhash64("blob").alias("blob_key"), "blob")
        .agg(
            sort_array(
                collect_list(struct("start", "rank", "end", kind.alias("kind")))
            ).alias("secrets")
        )
    )
    join_keys = {"blob_key": xxhash64(_blob_hash()), "blob": _blob_hash()}
    joined = attach(
        doc_versions,
        join_keys,
        secrets_by_blob,
        keys_like=blob_hashes.select(xxhash64("blob").alias("blob_key")),
    )
    fields = ("kind", "start", "end")
    secrets = transform(
        "secrets", lambda secret: struct(*(secret[name].alias(name) for name in fields))
    )
    return joined.withColumn("secrets", coalesce(secrets, array()))


def redact_secrets(
    scanned_docs: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each range of ``text`` covered by secrets with ``placeholder``. Expects the output of ``find_secrets``."""
    passthrough = PassthroughColumns(scanned_docs)
    inputs = {
        "text": when(size("secrets") > 0, text_bytes()),
        "secrets": col("secrets"),
    }
    with_inputs = passthrough.beside(inputs)
    redacted = with_computed_columns(
        with_inputs,
        {name: col(name) for name in inputs},
        partial(_redact_batch, placeholder),
        "text string",
    )
    text_col = passthrough.neutral("text")
    return passthrough.restore(
        redacted.withColumn(text_col, coalesce("text", text_col)), []
    )


def secret_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' findings.

    Reuse the same ``warehouse_dir`` to scan incrementally.
    """
    scanned_docs = find_secrets(
        read_corpus(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_secrets(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_secrets(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_secrets(col("secrets")).alias("spans"),
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_bytes(), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<long>")


def _materialize_blob_hashes(doc_versions: DataFrame) -> DataFrame:
    return materialize(doc_versions.select(_blob_hash().alias("blob")), "blobs")


def _scan_new_blobs(
    doc_versions: DataFrame,
    blob_hashes: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[SecretRule],
) -> DataFrame:
    with warehouse.transaction() as transaction:
        pending = blob_hashes.distinct().withColumn(
            "rules", array_distinct(_rule_versions(rules))
        )
        if transaction.has(LEDGER_TABLE):
            entries = transaction.read(LEDGER_TABLE).join(
                pending.select("blob"), "blob", "left_semi"
            )
            applied_rules = entries.groupBy("blob").agg(
                flatten(collect_list("rules")).alias("seen")
            )
            missing_rules = array_except("rules", coalesce("seen", array())).alias(
                "rules"
            )
            pending = (
                pending.join(applied_rules, "blob", "left")
                .select("blob", missing_rules)
                .where(size("rules") > 0)
            )
            pending = materialize(pending, "unseen")
        texts = join_one_row_per_key(
            doc_versions.select(_blob_hash().alias("blob"), text_bytes().alias("text")),
            pending,
            ["blob"],
        )
        return transaction.append(
            LEDGER_TABLE,
            map_batches(texts, partial(_scan_batch, rules), _LEDGER_SCHEMA),
        )


def _scan_batch(rules: Sequence[SecretRule], batch: pa.RecordBatch) -> Columns:
    rules_by_version = {rule.version: rule for rule in rules}
    findings = []
    for content, rule_versions in zip(
        batch["text"].to_pylist(), batch["rules"].to_pylist(), strict=True
    ):
        text = content.decode(errors="replace")
        findings.append(
            [
                (version, *span)
                for version in rule_versions
                for span in rules_by_version[version].spans(text)
            ]
        )
    return {"blob": batch["blob"], "rules": batch["rules"], "findings": findings}


def _redact_batch(placeholder: str, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    for row_idx, secrets in enumerate(batch["secrets"].to_pylist()):
        if secrets:
            spans = [(secret["start"], secret["end"]) for secret in secrets]
            texts[row_idx] = replace_spans(
                texts[row_idx].decode(errors="replace"), spans, placeholder
            )
    return {"text": texts}
