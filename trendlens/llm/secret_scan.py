"""Secrets in every version of a file, scanning each distinct text once per rule.

Texts are addressed by their SHA-256. A ledger, one folder of Parquet files, holds what
each version of each rule found in each text, nothing found included. A run scans only
the pairs of text and rule version that the ledger lacks, adds them, and joins the
findings back to every path and version that holds the text. Scanning a new commit
costs its new texts; a changed rule costs one pass with that rule alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches of ``pattern`` whose ``group`` is shorter than
    ``least`` characters are dropped, after they have used up their characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Names the rule as it is written now; any change gives another name."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


#: In the order in which kinds are listed at one position.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)
_LEDGER = "rule string, blob string, spans array<struct<start:long,end:long>>"


def _ledger(space: Workspace, folder: str) -> DataFrame:
    """What the ledger holds so far; a folder that does not exist yet holds nothing."""
    jvm, sc = space.spark.sparkContext._jvm, space.spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path):
        return space.spark.read.schema(_LEDGER).parquet(folder)
    return space.spark.createDataFrame([], _LEDGER)


def _found(blobs: DataFrame, rule: Rule) -> DataFrame:
    """(rule, blob, start, end) of every match in the texts that lack the rule.

    The text between matches and the matches themselves give each position by adding
    up lengths, so a text with very many matches takes no longer per match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    hits = blobs.where(~F.array_contains("known", rule.version) & text.rlike(rule.pattern))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")
    )
    rows = hits.select("blob", F.posexplode(parts).alias("k", "p")).where("p.hit is not null").select("blob", "k", "p.*")
    value = F.regexp_extract("hit", rule.pattern, rule.group)
    rows = rows.select("blob", "k", F.length("gap").alias("gap"), F.length("hit").alias("hit"), F.length(value).alias("value"))
    return rows.selectExpr(
        f"'{rule.version}' as rule",
        "blob",
        "sum(gap + hit) over (partition by blob order by k) as end",
        "hit",
        "value",
    ).selectExpr("rule", "blob", "end - hit as start", "end", f"value >= {rule.least} as kept").where("kept").drop("kept")


def scan_versions(versions: DataFrame, text_col: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` without its text, with ``spans``: array<struct<kind, start, end>>.

    ``versions`` has one row per path and version, with any columns that name them; all
    but the text are returned as they are; a column ``spans`` gives way to the new one.
    Positions are code points and ends are exclusive; spans are ordered by start, then by the order of ``rules``. ``ledger``
    is a folder on shared storage, made by the first run and added to by later ones.
    A null text is an empty one; repeated rows stay; an empty table gives an empty
    result. Two runs must not add to one ledger at the same time."""
    space = Workspace(versions.sparkSession, "scan_versions")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rest = F.struct(*(F.col(f"`{c}`") for c in versions.columns if c.lower() not in (text_col.lower(), "spans")))
    named = space.store(versions.select(rest.alias("row"), F.sha2(text, 256).alias("blob")), "named")

    done = _ledger(space, ledger).where(F.col("rule").isin([r.version for r in rules]))
    done = done.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    unseen = named.select("blob").distinct().join(done, "blob", "left")
    unseen = unseen.select("blob", F.coalesce("known", F.array().cast("array<string>")).alias("known"))
    unseen = space.store(unseen.where(F.size("known") < len(rules)), "unseen")

    texts = versions.select(text.alias("text")).groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    lacking = F.lit(False)
    for rule in rules:
        lacking = lacking | (~F.array_contains("known", rule.version) & F.col("text").rlike(rule.pattern))
    suspects = space.store(texts.join(unseen, "blob").where(lacking), "suspects")

    found = None
    for rule in rules:
        own = _found(suspects, rule)
        found = own if found is None else found.unionByName(own)
    spans = found.groupBy("rule", "blob").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    pairs = unseen.select("blob", F.explode(F.array_except(F.array(*(F.lit(r.version) for r in rules)), "known")).alias("rule"))
    new = pairs.join(spans, ["rule", "blob"], "left")
    empty = F.array().cast("array<struct<start:long,end:long>>")
    new.select("rule", "blob", F.coalesce("spans", empty).alias("spans")).write.mode("append").parquet(ledger)

    order = F.create_map(*(x for k, r in enumerate(rules) for x in (F.lit(r.version), F.lit(k))))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    known = _ledger(space, ledger).where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
    each = known.select("blob", order[F.col("rule")].alias("k"), F.explode("spans").alias("s"))
    each = each.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "k", "s.end"))).alias("s"))
    each = each.select(
        "blob",
        F.transform("s", lambda x: F.struct(F.get(kinds, x["k"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"),
    )
    result = named.join(each, "blob", "left").select("row.*", F.coalesce("spans", F.array().cast(each.schema["spans"].dataType)).alias("spans"))
    return space.finish(result)
