"""Credentials in texts, with built-in functions only.

Strong patterns (an assignment to a password or token, an access key, a long
hexadecimal string) always count.  Weaker parts of a credential - an account
name, a random-looking string, the address of a service - mean little alone.
An interval join links them: around each weak part lies a scope, and the part
is reported only if the scope touches the parts that complete it.  The join runs
as running extremes over one text's parts - the last end so far and the next
start - so no pairs are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.spans import matches, placed, summary, with_masks

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = r"""(?i)\b(user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})"""
RANDOM = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
ENDPOINT = r"""(?i)\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftp|jdbc:[a-z]+)://[^\x20\t-\r"'<>]{4,}"""
BASE = ["assign", "access", "hex"]
SCOPE = 300


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Columns: ``doc_id, n_assign, n_access, n_hex``, ``base_sha256`` (digest of the
    strong spans' places), ``spans`` (all spans as text), ``found`` (the same as
    structs) and ``text_hash``.  Places are code points, the end exclusive.  Null
    and empty texts have no spans.  ``scope`` is the reach of a weak part.
    """
    text, low = F.col("text"), F.lower("text")
    named = F.lit(False)
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        named = named | F.contains(low, F.lit(word))
    spans = F.concat(
        matches(text, "assign", 0, ASSIGN, kept=lambda part: F.length(part) >= 6, group=2, guard=named),
        matches(text, "access", 1, ACCESS, guard=F.contains(text, F.lit("AKIA"))),
        matches(text, "hex", 2, HEX, guard=F.regexp_like(text, F.lit(HEX))),
        matches(text, "identifier", 3, IDENTIFIER, guard=F.regexp_like(low, F.lit(r"(?:user|login|account|id)[a-z]*[\"']? *[:=]"))),
        matches(text, "random", 4, RANDOM, guard=F.regexp_like(text, F.lit(r"[A-Za-z0-9+/_-]{20}"))),
        matches(text, "endpoint", 5, ENDPOINT, guard=F.contains(text, F.lit("://"))))
    keys = ["row_id", "doc_id", "text_hash"]
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = numbered.select(*keys, F.explode_outer(spans).alias("span"))
    parts = placed(rows, keys)
    # The second window runs backwards, as Spark computes windows up to the last row anew for every row.
    so_far = Window.partitionBy(*keys).orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy(*keys).orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def nearby(*kinds: str):
        part = F.col("kept") & F.col("kind").isin(*kinds)
        last_end, next_start = F.max(F.when(part, F.col("stop"))).over(so_far), F.min(F.when(part, F.col("start"))).over(from_here)
        return (F.coalesce(last_end >= F.col("start") - scope, F.lit(False))
                | F.coalesce(next_start <= F.col("stop") + scope, F.lit(False)))

    secret, user, service = nearby("assign", "hex", "random"), nearby("identifier", "access"), nearby("endpoint")
    complete = (F.when(F.col("kind") == "identifier", secret).when(F.col("kind") == "random", user)
                .when(F.col("kind") == "endpoint", secret & user).otherwise(True))
    linked = parts.withColumn("complete", complete).withColumn("kept", F.col("kept") & F.col("complete"))
    return summary(linked.drop("complete"), keys, BASE).drop("row_id")


def mask_secrets(docs: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; documents without one stay as they are."""
    return with_masks(docs, find_secrets(docs, **options), {}, mark)
