"""Replace personal data by surrogates of the same type, look and identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.storage import attach, read_table, store

EMAIL, SECRET, ADDRESS, PHONE, NUMBER, MAN, WOMAN, SURNAME = "email", "secret", "ip", "phone", "number", "man", "woman", "surname"

MEN_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
WOMEN_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
NAME_WORD = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"
NAME = rf"\.? {NAME_WORD}(?: {NAME_WORD})?"

# How access keys and tokens of common services begin, and JSON web tokens.
TOKEN_START = r"(?:A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[a-z]-|[spr]k_(?:live|test)_|sk-|AIza|npm_|hf_|eyJ)"

PHONES = [
    r"\+(?=(?:[ ().-]{0,3}[0-9]){7})[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}\b",
    r"\+(?=(?:[ ().-]{0,3}[0-9]){7})[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:[0-9][ .-]?)?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){1,5}\b",
    r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
    r"\b[0-9]{3}-[0-9]{3}-[0-9]{4}\b",
    r"\b(?<![0-9.])[0-9]{3}(?:\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}\b",
    r"\b0[1-9](?:[ .-]?[0-9]{2}){4}\b",  # French
    r"(?:\(0[0-9]{2,4}\)|\b0[0-9]{2,4})(?: ?[/-] ?| )(?=(?:[ -]?[0-9]){5,9}\b)[0-9]{2,9}(?:[ -][0-9]{1,4}){0,3}\b",  # German, British
    r"\b[6-9][0-9]{2} (?:[0-9]{3} [0-9]{3}|[0-9]{2} [0-9]{2} [0-9]{2})\b|\b9[0-9] [0-9]{3} [0-9]{2} [0-9]{2}\b",  # Spanish
    r"\b8[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{2}\b",  # Russian
]

# What is looked for, in order of precedence. A match's type is the group that holds it.
PATTERNS = {
    EMAIL: r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    SECRET: rf"\b(?:[0-9a-f]{{32,}}+|[0-9A-F]{{32,}}+)\b|\b{TOKEN_START}[\w-]{{16,}}+(?:\.[\w-]{{16,}}+)*+",
    ADDRESS: r"\b(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b(?!\.[0-9])",
    PHONE: "|".join(PHONES),
    NUMBER: r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b|\b(?:[0-9]{4}[ -]?){3}[0-9]{1,4}\b",
    MAN: rf"\b(?:{'|'.join(MEN_TITLES)}){NAME}",
    WOMAN: rf"\b(?:{'|'.join(WOMEN_TITLES)}){NAME}",
}
ANY = "(?U)" + "|".join(f"({p})" for p in PATTERNS.values())

# Something that every match holds; most texts have none of it and are scanned quickly.
HINT = rf"[@0-9]|[a-fA-F]{{32}}|{TOKEN_START}|(?:{'|'.join(MEN_TITLES + WOMEN_TITLES)})\.? "

# Country codes of phone numbers: one digit, two digits, and three for all others.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"

EDGE, GROUP = "\ufdd0", "\ufdd1"
"""Marks around a match and between its groups. Unicode keeps both out of texts."""

# Names are put together from these by the digits of a key, one of 16 for each digit.
LATIN = "ba be da do fa go ka la li ma mo na no ra ro ta".split()
CYRILLIC = "ба бе да до фа го ка ла ли ма мо на но ра ро та".split()
ENDINGS = {(MAN, False): "n", (WOMAN, False): "na", (SURNAME, False): "", (MAN, True): "н", (WOMAN, True): "на", (SURNAME, True): ""}


def permuted(key: str, digits: Column, base: int = 10) -> Column:
    """Another text of as many digits, such that no two texts of one length get the same.

    Each half is shifted by a keyed hash of the other in turn, which can be undone, so
    numbers need no check for collisions. With `base` 256, `digits` is an array of octets.
    """
    size = F.size(digits) if base == 256 else F.length(digits)
    right = F.call_function("div", size, F.lit(2)).cast("int")
    span = lambda places: F.pow(F.lit(float(base)), places).cast("long")
    if base == 256:
        first, last = digits[0] * 256 + digits[1], digits[2] * 256 + digits[3]
    else:
        half = lambda start, length: F.coalesce(F.nullif(F.substring(digits, start, length), F.lit("")), F.lit("0")).cast("long")
        first, last = half(F.lit(1), size - right), half(size - right + 1, right)
    start = F.struct(first.cast("long").alias("a"), last.cast("long").alias("b"), span(size - right).alias("of_a"), span(right).alias("of_b"))

    def turn(now: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), size, step, now["b"]), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % now["of_a"]
        return F.struct(now["b"].alias("a"), ((now["a"] + shift) % now["of_a"]).alias("b"), now["of_b"].alias("of_a"), now["of_a"].alias("of_b"))

    def spell(end: Column) -> Column:
        if base == 256:
            return F.concat_ws(".", *[F.call_function("div", end[h], F.lit(d)) % 256 for h in "ab" for d in (256, 1)])
        return F.concat(F.lpad(end["a"].cast("string"), size - right, F.lit("0")), F.lpad(end["b"].cast("string"), right, F.lit("0")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(8)), start, turn, spell)


def _new_digits(value: Column, kind: Column, key: str) -> Column:
    """Digits for a number. A phone number keeps its country code or leading zero.

    So all spellings of one phone number, national or international, stay one number.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    abroad = F.regexp_extract(digits, f"^(?:{COUNTRY})0?", 0)
    home = F.when(F.length(digits) == 11, F.regexp_extract(digits, "^[018]", 0)).otherwise(F.regexp_extract(digits, "^0", 0))
    start = F.when(kind == NUMBER, "").when(value.startswith("+"), abroad).otherwise(home)
    return F.concat(start, permuted(key, F.substring(digits, F.length(start) + 1, F.length(digits))))


def entities_of(value: Column, kind: Column) -> Column:
    """The entities in a value (`kind`, `identity`), which all its spellings share.

    First name and surname are one each, so a person keeps the surname without the
    first name. Letter case matters in tokens only.
    """
    words = F.split(F.lower(F.regexp_replace(value, r"^\S+ ", "")), " ")
    entity = lambda kind, identity: F.struct(kind.alias("kind"), identity.alias("identity"))
    surname = entity(F.lit(SURNAME), F.element_at(words, -1))
    single = F.when((kind == SECRET) & value.rlike(f"^{TOKEN_START}"), value).otherwise(F.lower(value))
    return (
        F.when(~kind.isin(MAN, WOMAN), F.array(entity(kind, single)))
        .when(F.size(words) == 1, F.array(surname))
        .otherwise(F.array(entity(kind, words[0]), surname))
    )


def _core(key: str, attempt: int) -> Column:
    """Surrogate of an entity before it takes on the look of a value."""
    identity, kind = F.col("identity"), F.col("kind")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, F.lit(attempt)), 256)
    core = F.when(kind == EMAIL, F.translate(F.substring(digest, 1, 16), "0123456789", "ghijkmnpqr")).otherwise(
        F.substring(F.repeat(digest, F.ceil(F.length(identity) / 64).cast("int")), F.lit(1), F.length(identity))
    )
    for (part, cyrillic), ending in ENDINGS.items():
        syllables = F.array(*[F.lit(s) for s in (CYRILLIC if cyrillic else LATIN)])
        chosen = [syllables[F.conv(F.substring(digest, at, 1), 16, 10).cast("int")] for at in range(1, 4 + attempt + (part == SURNAME))]
        name = F.initcap(F.concat(*chosen, F.lit(ending)))
        core = F.when((kind == part) & (identity.rlike(r"\p{IsCyrillic}") == F.lit(cyrillic)), name).otherwise(core)
    return core


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each entity, such that no two share one and none is a real value.

    `entities` has one row per `kind` and `identity`. Entities whose surrogate is
    taken try again with another draw. Names get longer with each round and all others are
    long, so there is always room and each round leaves a small part of the last.
    """
    left, done, attempt = entities, None, 0
    while True:
        drawn = store(left.withColumn("core", _core(key, attempt)), "surrogates")
        order = F.row_number().over(Window.partitionBy("kind", F.lower("core")).orderBy("identity"))
        taken = entities.select("kind", F.col("identity").alias("used"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", F.lower("core").alias("used")))
        won = drawn.withColumn("order", order).filter("order = 1").drop("order")
        won = store(won.join(taken, (won["kind"] == taken["kind"]) & (F.lower("core") == F.col("used")), "left_anti"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = drawn.drop("core").join(won.select("kind", "identity"), ["kind", "identity"], "left_anti")
        attempt += 1
        if left.isEmpty():
            return done


def dress(value: Column, kind: Column, core: Column) -> Column:
    """Give a surrogate the look of the value that it replaces."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    spelled = F.aggregate(
        F.split(value, ""),
        start,
        lambda done, char: F.when(
            char.rlike("^[0-9]$"),
            F.struct(F.concat(done["text"], F.substring(core, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )
    title = F.regexp_extract(value, r"^\S+ ", 0)
    start_of_token = F.regexp_extract(value, f"^{TOKEN_START}", 0)
    rest = F.substring(core, F.length(start_of_token) + 1, F.length(core))
    return (
        F.when(kind.isin(PHONE, NUMBER), spelled)
        .when(kind == ADDRESS, core)
        .when(kind == EMAIL, F.concat(core, F.lit("@mail.example")))
        .when(kind.isin(MAN, WOMAN), F.concat(title, core))
        .when(value == F.upper(value), F.concat(start_of_token, F.upper(rest)))
        .otherwise(F.concat(start_of_token, rest))
    )


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and id numbers, secrets and titled names.

    Surrogates depend on `key` and the entity alone, so an entity keeps one surrogate
    in all documents, however it is spelled, and two entities never share one. Numbers
    keep their punctuation and country code, access keys and tokens their start and
    length; names keep title, gender, script and number of parts (one or two), and
    people of one surname still share one. Without the key nobody can repeat the mapping.
    Names without a title aren't found. Numbers are found in the digits 0 to 9.

    Returns one row per document: the id, `text`, and `replaced`, the number of values
    replaced. Documents without any keep their text, a null text stays null. Each row of
    a repeated id is treated alone. The marks EDGE and GROUP are dropped from texts that may
    hold values. Other columns are ignored. No documents give no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    groups = GROUP.join(f"${n}" for n in range(1, len(PATTERNS) + 1))
    clean = F.translate("text", EDGE + GROUP, "")
    # Matches are every second piece. The row number lasts, as the pieces are written.
    marked = store(
        docs.filter(hinted)
        .select("id", F.split(F.regexp_replace(clean, ANY, EDGE + groups + EDGE), EDGE, -1).alias("pieces"))
        .withColumn("row", F.monotonically_increasing_id()),
        "marked-texts",
    )
    group = F.length(F.regexp_extract("piece", f"^{GROUP}*", 0))
    found = store(
        marked.select("row", F.posexplode("pieces").alias("at", "piece"))
        .filter("at % 2 = 1")
        .select("row", "at", F.array(*map(F.lit, PATTERNS))[group].alias("kind"), F.translate("piece", GROUP, "").alias("value")),
        "personal-data",
    )
    value, kind = F.col("value"), F.col("kind")
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long") % 256)
    numbers = found.filter(kind.isin(ADDRESS, PHONE, NUMBER)).withColumn(
        "core", F.when(kind == ADDRESS, permuted(key, octets, 256)).otherwise(_new_digits(value, kind, key))
    )
    parts = found.filter(~kind.isin(ADDRESS, PHONE, NUMBER)).select(
        "row", "at", "value", kind.alias("type"), F.posexplode(entities_of(value, kind)).alias("part", "entity")
    ).select("row", "at", "value", "type", "part", "entity.*")
    entities = store(parts.groupBy("kind", "identity").agg(F.count("*").alias("times")), "entities")
    words = F.transform(F.array_sort(F.collect_list(F.struct("part", "core"))), lambda word: word["core"])
    named = (
        attach(parts, surrogates(entities, key), ["kind", "identity"], "times")
        .groupBy("row", "at", "value", F.col("type").alias("kind"))
        .agg(F.array_join(words, " ").alias("core"))
    )
    values = (
        numbers.unionByName(named)
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", dress(value, kind, F.col("core"))))).alias("values"))
    )
    renewed = F.transform("pieces", lambda piece, at: F.coalesce(F.col("values")[at], piece))
    with_values = marked.filter("size(pieces) > 1").join(values, "row").select(
        "id", F.array_join(renewed, "").alias("text"), F.size("values").alias("replaced")
    )
    without = docs.filter(~hinted).unionByName(marked.filter("size(pieces) = 1").select("id", F.col("pieces")[0].alias("text")))
    return with_values.unionByName(without.withColumn("replaced", F.lit(0))).withColumnRenamed("id", id_col)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """`documents` with surrogates; the key comes from spark.orderlens.surrogateKey."""
    key = spark.conf.get("spark.orderlens.surrogateKey", "documents")
    return replace_personal_data(read_table(spark, folder, "documents"), key)
