"""Personal data in texts and the terms that give it away, with built-in functions only.

Addresses and numbers with a fixed form are found by pattern.  Taking them out
is not enough when other words still point to the same person.  Each personal
value is a protected entity, and the corpus tells how strongly a term reveals
it: the share of the term's documents in which it stands beside the entity.  A
term above the disclosure threshold is treated as personal data itself,
wherever it occurs.  It must stand beside the entity in several distinct surroundings, so
copies of one passage alone are no evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.spans import matches, placed, summary, with_masks
from cartwheel.llm.tables import stored

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"(?<![\p{L}\p{N}])\p{L}+(?![\p{L}\p{N}])"
#: Short words of grammar, which name nobody when written like this.
GRAMMAR = """I a an and are as at be but by can did do for get got had has he her him his how i if in is it its me my no nor not of off on
or our out own per she so the to too up us via was we who why yes yet you ab am auf aus bei bin bis da das dem den der des die du ein er es
für hat ich ihm ihn ihr im ist ja man mit nur ob sie um und uns vom von vor war was wie wir wo zu zum zur au aux ce ces car de dès du elle en
est et eu il ils je la le les leur lui ma mes moi mon ne nos on ou où par pas pour qui que sa se ses si son sur ta te tes toi ton tu un une
vos y à al con del dos el él eso fue ha han hay las lo los más mi mis muy ni o para por sin su sus tan te ti tus ya yo é e""".split()
BASE = ["email", "ip", "card", "phone"]
#: Characters on either side of an entity in which a term counts as beside it.
REACH = 80
#: Distinct surroundings that a term must share with one entity, and the least share of its documents.
MIN_SURROUNDINGS, MIN_DISCLOSURE = 3, 0.5
#: Parts into which text hashes fall; one of them shows which terms are too common.
PARTS = 16


def _base_spans(near: int = 0):
    text = F.col("text")

    def digits(part):
        return F.regexp_replace(part, "[^0-9]", "")

    return F.concat(
        matches(text, "email", 0, EMAIL, near=near, guard=F.contains(text, F.lit("@"))),
        matches(text, "ip", 1, IP, near=near, guard=F.regexp_like(text, F.lit(r"[0-9]\.[0-9]++\.[0-9]")),
                kept=lambda part: F.regexp_like(part, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        matches(text, "card", 2, CARD, near=near, guard=F.regexp_like(text, F.lit(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]")),
                kept=lambda part: F.length(digits(part)).between(12, 19) & F.call_function("luhn_check", digits(part))),
        matches(text, "phone", 3, PHONE, near=near, guard=F.contains(text, F.lit("+")),
                kept=lambda part: F.length(digits(part)).between(9, 15)))


def revealing_terms(docs: DataFrame, min_surroundings: int = MIN_SURROUNDINGS,
                    min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """``text_hash, terms``: for each text with revealing terms, those terms in lower case.

    A term reveals an entity when at least ``min_disclosure`` of the texts that
    use it have it beside that entity, in ``min_surroundings`` distinct
    surroundings or more.  Equal texts count once.
    """
    beside = (docs.select(F.xxhash64("text").alias("text_hash"), F.explode(_base_spans(REACH)).alias("span")).where("span.kept")
              .select("text_hash", F.xxhash64(F.lower("span.value")).alias("entity"), "span.near").distinct())
    grammar = F.array(*map(F.lit, dict.fromkeys(GRAMMAR)))
    terms = F.array_distinct(F.transform(F.array_except(F.regexp_extract_all("near", F.lit(TERM), F.lit(0)), grammar), F.lower))
    words = beside.select("text_hash", "entity", F.xxhash64(F.lower("near")).alias("near"), F.explode(terms).alias("term"))
    joint = (words.groupBy("entity", "term").agg(F.count_distinct("near").alias("surroundings"), F.count_distinct("text_hash").alias("joint"))
             .where(F.col("surroundings") >= min_surroundings).groupBy("term").agg(F.max("joint").alias("joint")))
    terms = stored(joint)

    def words_in(texts: DataFrame) -> DataFrame:
        return texts.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))

    # A term that stands in too many texts of one part of all hashes stands in too many texts.  Most terms beside an entity
    # are common words, and this removes them before their texts are looked up.
    part = docs.where(F.pmod(F.xxhash64("text"), F.lit(PARTS)) == 0).select("text").distinct()
    seen = words_in(part).groupBy("term").agg(F.count("*").alias("seen"))
    likely = stored(terms.join(seen, "term", "left").where(F.col("joint") >= F.coalesce("seen", F.lit(0)) * min_disclosure).drop("seen"))
    hits = stored(words_in(docs).join(likely, "term").distinct())
    strong = hits.groupBy("term").agg(F.count("*").alias("texts"), F.first("joint").alias("joint")).where(
        F.col("joint") >= F.col("texts") * min_disclosure)
    return stored(hits.join(strong.select("term"), "term").groupBy("text_hash").agg(F.collect_set("term").alias("terms")))


def find_personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Columns: ``doc_id, n_email, n_ip, n_card, n_phone``, ``base_sha256`` (digest of
    these kinds' places), ``spans`` (all spans as text, ``term`` among them),
    ``found`` (the same as structs) and ``text_hash``.  Places are code points, the
    end exclusive.  Null and empty texts have no spans.
    """
    reveals = revealing_terms(docs, **thresholds)
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    known = texts.join(reveals, "text_hash", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = matches(F.col("text"), "term", 4, pattern, guard=F.col("terms").isNotNull())
    keys = ["row_id", "doc_id", "text_hash"]
    rows = known.select(*keys, F.explode_outer(F.concat(_base_spans(), terms)).alias("span"))
    return summary(placed(rows, keys), keys, BASE).drop("row_id")


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with personal data generalised to its kind and revealing terms removed."""
    marks = {"email": "[EMAIL]", "ip": "[ADDRESS]", "card": "[CARD]", "phone": "[PHONE]"}
    return with_masks(docs, find_personal_data(docs, **thresholds), marks, "")
