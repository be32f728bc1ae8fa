"""Secret scanning with a ledger of texts already scanned.

Every version of every file is addressed by the hash of its content (its blob). The
ledger says which rules each blob has been scanned with. A run scans each distinct
blob once, only with the rules it has not seen, and joins the findings back to every
path that holds the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.sources import read_or_empty

SPANS_AT_ONCE = 64
LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<rule:string,kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has
    ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        """The kind with a hash of the definition: a changed rule scans anew."""
        return f"{self.kind}:{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("prefixed_key", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
)


def _matches(text: Column, rule: SecretRule) -> Column:
    """The matches of a rule in order, each with the length of the text since the one
    before. Most texts have none and stop at the first test."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern, -1).alias("before"),
    )
    length = lambda part: F.coalesce(F.length(part), F.lit(0))
    found = F.transform(
        matches,
        lambda m, place: F.struct(
            F.lit(rule.key).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            place.alias("place"),
            length(m["before"]).alias("gap"),
            length(m["match"]).alias("length"),
            (length(m["value"]) >= rule.least).alias("counts"),
        ),
    )
    none = F.array().cast("array<struct<rule:string,kind:string,place:int,gap:int,length:int,counts:boolean>>")
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _place_spans(scanned: DataFrame) -> DataFrame:
    """Ledger rows from the matches of each blob: a running sum of the lengths gives their
    positions in characters, so a text with very many matches takes no longer for each."""
    each = scanned.select("blob", "rules", F.inline_outer("matches"))
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
    span = F.struct("rule", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("counts"), span)).alias("spans"))


def _with_blobs(versions: DataFrame, path: str, text: str) -> DataFrame:
    value = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(value, 256).alias("blob"), value.alias("text"))


def scan_unseen(
    versions: DataFrame,
    path: str = "path",
    text: str = "text",
    rules: tuple[SecretRule, ...] = RULES,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """New ledger rows (`LEDGER_SCHEMA`): each distinct text that ``ledger`` does not
    show as scanned with every rule, scanned with those missing. Append them to the
    ledger. A null text counts as empty."""
    rows = _with_blobs(versions, path, text)
    # The text itself moves once for each blob, from the first path that holds it.
    chosen = rows.groupBy("blob").agg(F.min(F.struct("path")).alias("first"))
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    if ledger is None:
        chosen = chosen.withColumn("missing", keys)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        missing = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        chosen = chosen.join(seen, "blob", "left").withColumn("missing", missing).where("size(missing) > 0")
    first = chosen.select(F.col("blob").alias("b"), F.col("first.path").alias("p"), "missing")
    same = (F.col("blob") == F.col("b")) & F.col("path").eqNullSafe(F.col("p"))
    unseen = rows.join(first, same).select("blob", "text", "missing")
    found = [_matches(F.when(F.array_contains("missing", rule.key), F.col("text")), rule) for rule in rules]
    scanned = unseen.select("blob", F.col("missing").alias("rules"), F.concat(*found).alias("matches"))
    return _place_spans(scanned.dropDuplicates(["blob"]))


def update_ledger(
    versions: DataFrame, ledger_path: str, path: str = "path", text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` does not cover yet, add it there and return
    the whole ledger. The first run starts one."""
    spark = versions.sparkSession
    known = read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    scan_unseen(versions, path, text, rules, known).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def find_secrets(
    versions: DataFrame, ledger: DataFrame, path: str = "path", text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """The spans of every version: its path, blob and ``spans``, an array of kind,
    start and end (in characters, end exclusive) by start and then rule order, from
    a ledger that covers its blob. Rows that repeat stay."""
    order = F.array(*(F.lit(rule.key) for rule in rules))
    found = (
        ledger.select("blob", F.explode("spans").alias("s"))
        .where(F.array_contains(order, F.col("s.rule")))
        .select("blob", F.struct("s.start", F.array_position(order, F.col("s.rule")).alias("rank"), "s.end", "s.kind").alias("s"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("s")).alias("found"))
    )
    spans = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,rank:bigint,end:int,kind:string>>")),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    every = _with_blobs(versions, path, text).select("path", "blob")
    return every.join(found, "blob", "left").select(F.col("path").alias(path), "blob", spans.alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans by one. ``spans``
    are in order of their start.

    Each step of an aggregate copies what it has gathered, so the spans are taken in
    groups, each with only the piece of the text that it covers."""
    reached = lambda n: F.coalesce(F.array_max(F.slice(spans, 1, n)["end"]), F.lit(0))

    def group(k: Column) -> Column:
        begin, end = reached(k * SPANS_AT_ONCE), reached((k + 1) * SPANS_AT_ONCE)
        piece = F.substring(text, begin + 1, end - begin)
        start = F.struct(begin.alias("begin"), begin.alias("at"), piece.alias("piece"), F.lit("").alias("done"))

        def add(state: Column, s: Column) -> Column:
            before = F.substring(state["piece"], state["at"] - state["begin"] + 1, s["start"] - state["at"])
            done = F.when(s["start"] >= state["at"], F.concat(state["done"], before, F.lit(mark))).otherwise(state["done"])
            at = F.greatest(state["at"], s["end"])
            return F.struct(state["begin"].alias("begin"), at.alias("at"), state["piece"].alias("piece"), done.alias("done"))

        return F.aggregate(F.slice(spans, k * SPANS_AT_ONCE + 1, SPANS_AT_ONCE), start, add, lambda state: state["done"])

    groups = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / SPANS_AT_ONCE).cast("int"))
    rest = F.substring(text, reached(F.size(spans)) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(groups, group), ""), rest)).otherwise(text)
