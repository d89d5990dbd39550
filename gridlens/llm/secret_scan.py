"""Find secrets in versioned texts, scanning each content and rule only once.

Every version of every path is addressed by the SHA-256 of its text. A ledger table keeps,
for each content (blob) and rule version ever scanned, the spans found, an empty list
included. A run scans only the pairs that the ledger lacks: new contents under all rules,
known contents under new or changed rules. Findings are then joined back to all paths.

Only built-in functions run here, so the scan stays in Spark's own engine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.sources.sinks import table_exists


class Rule(NamedTuple):
    """A secret's pattern. ``value`` is the group that must have ``least`` characters (0: the
    whole match); raise ``version`` when the pattern changes."""

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 0


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    # A private key in PEM armour, with its headers; the longest keys in use stay far below the bound.
    Rule("key", 1, r"-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=:,.\x09-\x0D\x20-]{1,20000}?-----END [A-Z0-9 ]{0,30}PRIVATE KEY-----"),
    # A signed JSON web token: header and claims are JSON objects in base64, so both begin with eyJ.
    Rule("signed", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    # An address that carries a password: scheme://user:password@host.
    Rule("login", 1, r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x00-\x20/:@"'<>]{0,200}:([^\x00-\x20/:@"'<>]+)@[A-Za-z0-9\[][A-Za-z0-9.:\]-]*""", 1, 4),
    # Tokens with an issuer's fixed prefix: code hosting, chat, payment and map services.
    Rule("issued", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}"),
)
SPANS = "array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in characters, end exclusive.

    The pattern is extracted together with the text before it, so the lengths add up to
    positions; what follows the last match is taken by the second alternative.
    """
    whole = F.lit(rf"([\s\S]*?)({rule.pattern})|[\s\S]+")
    parts = F.arrays_zip(*(F.regexp_extract_all(text, whole, F.lit(g)).alias(name)
                           for g, name in ((0, "all"), (2, "match"), (2 + rule.value, "value"))))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["all"])
        span = F.struct((end - F.length(part["match"])).alias("start"), end.alias("end"))
        hit = (part["match"] != "") & (F.length(part["value"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(hit, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the (blob, text) pairs that ``ledger`` lacks under ``rules`` and append them.

    A pair that an interrupted run left out is scanned by the next one.
    """
    spark = versions.sparkSession
    blobs = versions.dropDuplicates(["blob"])
    if table_exists(spark, ledger):
        done = (spark.read.parquet(ledger).groupBy("blob")
                .agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done")))
        blobs = blobs.join(done, "blob", "left")
    else:
        blobs = blobs.withColumn("done", F.array().cast("array<string>"))
    wanted = F.lit([f"{r.kind}:{r.version}" for r in rules])
    blobs = blobs.filter(F.col("done").isNull() | (F.size(F.array_except(wanted, "done")) > 0))
    scanned = F.array(*[
        F.when(~F.coalesce(F.array_contains("done", f"{r.kind}:{r.version}"), F.lit(False)), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")))
        for r in rules])
    (blobs.select("blob", F.explode(scanned).alias("s")).filter("s is not null").select("blob", "s.*")
     .write.mode("append").parquet(ledger))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Secrets of every row: doc_id, text and findings, ordered by start, then by rule.

    ``findings`` is an array of (start, rank, kind, end), where rank is the rule's place in
    ``rules``. A null text is empty and has none. Repeated rows share one scan; an empty
    table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"), *carry)
    update_ledger(versions.select("blob", "text"), ledger, rules)
    rank = F.array_position(F.lit([r.kind for r in rules]), F.col("kind"))
    current = F.concat_ws(":", "kind", "version").isin([f"{r.kind}:{r.version}" for r in rules])
    found = (spark.read.parquet(ledger).filter(current & (F.size("spans") > 0)).distinct()
             .select("blob", F.explode("spans").alias("s"), rank.alias("rank"), "kind").groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("s.start", "rank", "kind", "s.end"))).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return versions.join(found, "blob", "left").select("doc_id", "text", *carry, F.coalesce("findings", none).alias("findings"))


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with each found span replaced by ``mask``; overlapping spans become one."""
    def keep(state: Column, hit: Column) -> Column:
        new = hit["start"] >= state["at"]
        kept = F.concat(state["text"], F.substr(text, state["at"] + 1, hit["start"] - state["at"]), F.lit(mask))
        return F.struct(F.when(new, kept).otherwise(state["text"]).alias("text"), F.greatest(state["at"], hit["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(findings, start, keep, lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(findings) > 0, masked).otherwise(text)
