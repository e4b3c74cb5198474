"""Incremental secret scanning backed by a ledger of blobs, using only built-in functions.

Each file version is identified by the SHA-256 of its text (a *blob*). The ledger records which rule
versions each blob has been scanned with and where they matched. A run scans only the (blob, rule
version) pairs missing from the ledger: a copied or reverted file is only hashed, and changing a
rule reruns only that rule. The ledger stores match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    bind_once,
    prefix_sums,
    unique_column_name,
    text_or_empty,
)
from tallyloom.llm.sieve import join_with_prefilter
from tallyloom.llm.spans import redact
from tallyloom.sources.scratch import Workspace, materialize
from tallyloom.sources.warehouse import Table, Warehouse

SECRET_LEDGER = Table(
    "secret_ledger",
    "blob binary, rule_versions array<string>,"
    " findings array<struct<rule_version:string,start:int,end:int>>",
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    A match whose capture ``group`` is shorter than ``min_length`` characters is discarded, and the
    search resumes after it. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A version identifier that changes whenever the rule's definition changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(-----END [A-Z ]++-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


class SecretLedger:
    """Reads and updates a warehouse's secret ledger for a given set of rules.

    ``versions`` is any DataFrame with one row per file version, keyed for example by path and
    commit or by document id. Null text is treated as the empty blob. Duplicate rows and rows with
    null keys are processed like any other, and an empty input adds nothing to the ledger.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[SecretRule] = RULES,
        text_column: str = "text",
    ) -> None:
        if not rules:
            raise ValueError("a secret scan needs at least one rule")
        self.table = warehouse.open(SECRET_LEDGER)
        self._rules = list(dict.fromkeys(rules))
        self._text_column = text_column
        self._rule_versions = F.lit([rule.version for rule in self._rules])
        self._blob = F.unhex(F.sha2(text_or_empty(text_column), 256))

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> None:
        """Scan new (blob, rule version) pairs and append the results in a single commit.

        One representative row per blob, chosen by the hash of its ``keys``, supplies the text. This
        avoids collecting all copies of a blob in one task, and if few blobs are new, no text is
        shuffled at all.
        """
        hashed_versions = versions.select(
            self._blob.alias("blob"),
            F.xxhash64(*keys).alias("holder"),
            text_or_empty(self._text_column).alias("text"),
        )
        findings = [
            F.when(
                F.array_contains("rule_versions", rule.version),
                _find_rule_matches(F.col("text"), rule),
            )
            for rule in self._rules
        ]
        with Workspace() as workspace:
            pending_blobs = workspace.store(self._unseen(hashed_versions))
            if not pending_blobs.isEmpty():
                scan_results = hashed_versions.join(
                    pending_blobs, ["blob", "holder"]
                ).select(
                    "blob",
                    "rule_versions",
                    F.flatten(F.array_compact(F.array(*findings))).alias("findings"),
                )
                self.table.append(scan_results.distinct())

    def annotate(self, versions: DataFrame) -> DataFrame:
        """Add a ``secrets`` column to already scanned versions, replacing any existing one.

        Each secret is a span of code points with a ``kind``, sorted by start and then rule order.
        """
        return self._join_secrets(versions, "secrets")

    def redact(
        self,
        versions: DataFrame,
        placeholder: str = "[SECRET]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace the secrets in already scanned versions with ``placeholder``.

        If given, ``length_column`` is updated for redacted rows. All other values are unchanged.
        """
        secrets_column = unique_column_name(versions, "secrets")
        text = F.col(self._text_column)
        redacted = self._join_secrets(versions, secrets_column).withColumn(
            self._text_column, redact(text, F.col(secrets_column), placeholder)
        )
        if length_column is not None:
            length = F.when(F.size(secrets_column) > 0, F.length(text)).otherwise(
                F.col(length_column)
            )
            redacted = redacted.withColumn(length_column, length)
        return redacted.drop(secrets_column)

    def _unseen(self, hashed_versions: DataFrame) -> DataFrame:
        """Return each ``blob`` to scan, its missing ``rule_versions`` and a ``holder`` row hash."""
        scanned_rule_versions = F.flatten(F.collect_list("rule_versions"))
        return (
            hashed_versions.drop("text")
            .unionByName(self.table.read().drop("findings"), allowMissingColumns=True)
            .groupBy("blob")
            .agg(
                F.min("holder").alias("holder"),
                F.array_except(self._rule_versions, scanned_rule_versions).alias(
                    "rule_versions"
                ),
            )
            .filter(F.col("holder").isNotNull() & (F.size("rule_versions") > 0))
        )

    def _join_secrets(self, versions: DataFrame, output_column: str) -> DataFrame:
        kinds = F.lit([rule.kind for rule in self._rules])

        def with_rule_index(finding: Column) -> Column:
            rule_index = F.array_position(
                self._rule_versions, finding["rule_version"]
            ).cast("int")
            start = finding["start"].alias("start")
            end = finding["end"].alias("end")
            return F.struct(start, rule_index.alias("rule"), end)

        def with_rule_kind(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rule"]).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        all_findings = F.transform(
            F.flatten(F.collect_list("findings")), with_rule_index
        )
        active_findings = F.sort_array(
            F.filter(all_findings, lambda finding: finding["rule"] > 0)
        )
        blob_column = unique_column_name(versions, "blob")
        secrets_by_blob = materialize(
            self.table.read()
            .filter(F.size("findings") > 0)
            .groupBy(F.col("blob").alias(blob_column))
            .agg(F.transform(active_findings, with_rule_kind).alias(output_column))
        )
        hashed_versions = versions.withColumn(blob_column, self._blob).drop(
            output_column
        )
        # Most versions contain no secrets, so prefilter to avoid shuffling them.
        joined = join_with_prefilter(
            hashed_versions, secrets_by_blob, blob_column, "left"
        )
        return joined.withColumn(
            output_column, F.coalesce(output_column, F.array())
        ).drop(blob_column)


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return a rule's match spans, or null. Offsets are prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def build_finding(end: Column, length: Column) -> Column:
        version = F.lit(rule.version).alias("rule_version")
        return F.struct(version, (end - length).alias("start"), end.alias("end"))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, match: gap + match)
        )
        valid_findings = F.zip_with(
            F.zip_with(ends, match_lengths, build_finding),
            get_lengths(F.regexp_extract_all(text, pattern, rule.group)),
            lambda finding, group_length: F.when(
                group_length >= rule.min_length, finding
            ),
        )
        return F.when(F.size(match_lengths) > 0, F.array_compact(valid_findings))

    return bind_once(
        get_lengths(F.regexp_extract_all(text, pattern, 0)), locate_matches
    )
