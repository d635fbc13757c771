"""Personal data in texts, and sanitising the words that give it away.

Patterns find the protected entities: mail addresses, IP addresses, payment cards and
phone numbers.  A word of the same document can reveal one too, or the mail domain or
number range it belongs to.  How strongly is estimated from the whole corpus: the
pointwise mutual information of word and entity, as a share of the entity's own
information, is 0 for unrelated words and 1 for a word found nowhere else.  Words over a
threshold are generalised, over a higher one removed, wherever they stand in the document.
An entity may stand in a single document; then a word that this document repeats and no
other one has points to it just as surely.
Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.texts import set_aside

# Kinds of entities in their order, as Java patterns.  Possessive quantifiers and the look
# behind only save time: no match could start or end elsewhere.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text needs to hold for a pattern to be worth trying.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"\p{L}[\p{L}\p{N}]++"
TERM = "term"

# What to cut from an entity, as written by _plain, to get the mail domain or number range it belongs to.
OWN_PART = {"email": r"^[^@]+", "ip": r"[0-9]+$", "card": r"(?<=^[0-9]{6})[0-9]+$", "phone": r"[0-9]{4}$"}
# Words expected to meet an entity as often by chance, over the whole vocabulary, at which a meeting stops to count.
BY_CHANCE = 0.05
# Fingerprints of a document; copies agree in at least one, and count as one document when meetings are judged.
FINGERPRINTS = 4
GENERALISE_FROM, REMOVE_FROM = 0.7, 0.9

SPANS = "array<struct<start:int,stop:int,value:string>>"
# Matches kept in one array while a text is walked; full arrays are set aside, so that many matches cost no copying.
AT_ONCE = 256


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, stop, value), in characters from 0."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(a: Column, pair: Column) -> Column:
        start = a["at"] + F.length(pair["gap"])
        stop = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("value")))
        full = F.size(a["last"]) >= AT_ONCE
        return F.struct(stop.alias("at"), F.when(full, new).otherwise(F.concat(a["last"], new)).alias("last"),
                        F.when(full, F.concat(a["rest"], F.array(a["last"]))).otherwise(a["rest"]).alias("rest"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("last"), F.array().cast(f"array<{SPANS}>").alias("rest"))
    walked = F.aggregate(pairs, begin, step, lambda a: F.concat(F.flatten(a["rest"]), a["last"]))
    return F.filter(walked, lambda m: m["value"].isNotNull())


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:  # i counts from the right, from 0
        digit = digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * (1 + i % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """All entities of a text as (start, kind number, stop, kind, value), sorted; null texts have none."""
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        kept = F.transform(F.filter(matches(text, pattern), _checker(kind)), _labeller(i, kind))
        none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,value:string>>")
        found.append(F.when(text.rlike(HINTS[kind]), kept).otherwise(none))
    return F.array_sort(F.concat(*found))


def _checker(kind: str):
    return lambda m: _valid(kind, m["value"])


def _labeller(rank: int, kind: str):
    return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"),
                              F.lit(kind).alias("kind"), m["value"].alias("value"))


def _plain(entity: Column) -> Column:
    """An entity without differences in case or punctuation."""
    return F.when(entity["kind"].isin("card", "phone"), F.regexp_replace(entity["value"], "[^0-9]", "")).otherwise(F.lower(entity["value"]))


def _named(entity: Column) -> Column:
    """The entity, and the domain or range it belongs to."""
    cut = F.coalesce(*(F.when(entity["kind"] == k, F.regexp_replace(_plain(entity), p, "")) for k, p in OWN_PART.items()))
    return F.array(F.concat_ws(":", entity["kind"], _plain(entity)), F.concat_ws(":", entity["kind"], F.lit("of"), cut))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _fingerprint(seed: int) -> Column:
    """The least hash of two successive words: different texts share few of them, copies most."""
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b, F.lit(seed)))
    return F.array_min(pairs).alias(f"print{seed}")


def entity_holders(held: DataFrame) -> DataFrame:
    """(row, holders, with_entity) for every entity, domain or range that several documents hold.

    `holders` stands for the set of these documents: entities always found together are judged as one.
    """
    named = held.select("_row", F.explode(F.array_distinct(F.flatten(F.transform("entities", _named)))).alias("entity"))
    known = named.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("_row")).alias("rows")) \
        .where("with_entity > 1").select("entity", "with_entity", F.xxhash64("with_entity", "rows").alias("holders"))
    return named.join(known, "entity").select("_row", "holders", "with_entity").distinct()


def own_terms(held: DataFrame, held_text: str, spread: DataFrame, vocabulary: int, chars: int) -> DataFrame:
    """(_row, term, disclosure) of the words that a document repeats and no other document has.

    A word as common everywhere as in this document would miss all others by chance alone in small
    corpora, or if the document is most of the corpus; such words don't count.
    """
    repeated = held.select("_row", F.length(held_text).alias("length"), F.explode(_words(held_text)).alias("term")) \
        .groupBy("_row", "length", "term").agg(F.count("*").alias("times")).where("times > 1")
    missed = F.exp(-F.col("times") * (F.lit(chars) / F.col("length") - 1))
    return repeated.where(F.lit(vocabulary) * missed < BY_CHANCE).join(spread, "term", "left_anti") \
        .select("_row", "term", F.lit(1.0).alias("disclosure"))


def disclosing_terms(held: DataFrame, held_text: str, holders: DataFrame, spread: DataFrame, vocabulary: int, total: int) -> DataFrame:
    """(holders, term, disclosure) of the terms that give an entity away, from counts over all documents."""
    words = held.join(holders.select("_row").distinct(), "_row", "left_semi").select("_row", _words(held_text).alias("words")) \
        .select("_row", *(_fingerprint(i) for i in range(FINGERPRINTS)), F.array_distinct("words").alias("words")) \
        .withColumn("term", F.explode("words")).drop("words")
    # No word in more documents than this reaches the threshold, even if it is in all that hold the entity.
    most = F.pow(F.lit(float(total)), 1 - GENERALISE_FROM) * F.pow("with_entity", F.lit(GENERALISE_FROM)) + 1
    met = words.join(spread, "term").join(holders, "_row").where(F.col("with_term") <= most) \
        .groupBy("holders", "with_entity", "term", "with_term").agg(
            F.count("*").alias("both"), F.least(*(F.approx_count_distinct(f"print{i}") for i in range(FINGERPRINTS))).alias("apart")) \
        .where("both > 1 and apart > 1").withColumn("apart", F.least("apart", "both"))
    # Chernoff's bound on the chance that so many of the term's documents hold the entity.
    tries = F.col("with_term") - F.col("both") + F.col("apart")
    hit, expected = F.col("apart") / tries, F.col("with_entity") / F.lit(total)
    surprise = tries * (hit * F.log(hit / expected) + F.when(hit < 1, (1 - hit) * F.log((1 - hit) / (1 - expected))).otherwise(0.0))
    share = F.log(F.col("both") * total / F.col("with_term") / F.col("with_entity")) / F.log(total / F.col("with_entity"))
    return met.where((F.col("with_entity") < total) & (hit > expected) & (F.lit(vocabulary) * F.exp(-surprise) < BY_CHANCE)) \
        .select("holders", "term", share.alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def find_private_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add entities and terms, the private spans of every document.

    entities: (start, rank, stop, kind, value), sorted by start, then kind.  terms: all
    places outside entities of words that disclose an entity of the document, as (start,
    stop, disclosure), sorted.  Words are judged with the entities, domains and ranges that several
    documents hold, or because only this document has them, more than once; copies prove nothing.
    An empty table gives no rows.  Positions count characters from 0.  Texts without
    entities, null and empty ones included, have no terms either.  Repeated rows are
    judged alike.  Columns of these names are replaced; without keep_text the text
    column is left out.
    """
    marked = docs.drop("entities", "terms", "_row", "_held").withColumn("entities", entities(F.col(text)))
    held_text = text if keep_text else "_held"
    if not keep_text:
        marked = marked.withColumn("_held", F.when(F.size("entities") > 0, F.col(text))).drop(text)
    marked = stored(marked.withColumn("_row", F.monotonically_increasing_id()), "entities")
    held = marked.where(F.size("entities") > 0)
    holders = stored(entity_holders(held), "entity-holders")
    spread = stored(docs.select(F.explode(F.array_distinct(_words(text))).alias("term")).groupBy("term")
                    .agg(F.count("*").alias("with_term")).where("with_term > 1"), "terms")
    total, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    # few documents hold entities, in few files, yet each takes long: deal them out by row
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, vocabulary = held.select("_row", held_text).repartition(tasks, "_row"), max(1, spread.count())
    telling = stored(disclosing_terms(dealt, held_text, holders, spread, vocabulary, total), "disclosing-terms")
    own = stored(own_terms(dealt, held_text, spread, vocabulary, chars), "own-terms")
    sought = holders.join(telling, "holders").select("_row", "term", "disclosure").unionByName(own) \
        .groupBy("_row", "term").agg(F.max("disclosure").alias("disclosure"))
    outside = lambda m: ~F.exists("entities", lambda e: (e["start"] < m["stop"]) & (m["start"] < e["stop"]))
    terms = held.join(sought.select("_row").distinct(), "_row", "left_semi") \
        .select("_row", F.explode(matches(F.col(held_text), WORD)).alias("word")) \
        .withColumn("term", F.lower("word.value")).join(sought, ["_row", "term"]) \
        .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("word.start", "word.stop", "disclosure"))).alias("terms"))
    none = F.array().cast("array<struct<start:int,stop:int,disclosure:double>>")
    return held.join(terms, "_row", "left").withColumn("terms", F.filter(F.coalesce("terms", none), outside)) \
        .unionByName(marked.where(F.size("entities") == 0).withColumn("terms", none)).drop("_row", "_held")


def sanitised_text(text: str) -> Column:
    """The text with entities replaced by their kind, and terms by a general word or nothing."""
    marks = F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["stop"].alias("stop"),
                                                   F.concat(F.lit("["), e["kind"], F.lit("]")).alias("mark"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"),
                                                F.when(t["disclosure"] >= REMOVE_FROM, "").otherwise("[word]").alias("mark")))))
    step = lambda a, m: F.when(m["stop"] <= a["at"], a).otherwise(F.struct(
        m["stop"].alias("at"), F.concat(a["made"], F.when(m["start"] >= a["at"], F.concat(
            F.col(text).substr(a["at"] + 1, m["start"] - a["at"]), m["mark"])).otherwise("")).alias("made")))
    changed = F.aggregate(marks, F.struct(F.lit(0).alias("at"), F.lit("").alias("made")), step,
                          lambda a: F.concat(a["made"], F.col(text).substr(a["at"] + 1, F.length(text))))
    return F.when(F.size("entities") > 0, changed).otherwise(F.col(text))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with private data taken out of their texts; all other columns stay, whatever their names."""
    texts, restored = set_aside(docs, text)
    return restored(find_private_data(texts, text).withColumn(text, sanitised_text(text)))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private spans of every document, counted by kind and listed as kind:start:stop."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
    listed = F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["rank"].alias("rank"), e["stop"].alias("stop"), e["kind"].alias("kind"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), t["stop"].alias("stop"), F.lit(TERM).alias("kind")))))
    return find_private_data(docs, keep_text=False).select(
        "doc_id", *(F.size(F.filter("entities", _of_kind(k))).cast("bigint").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.array_join(F.transform("entities", line), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(listed, line), ",").alias("spans"))


def _of_kind(kind: str):
    return lambda e: e["kind"] == kind
