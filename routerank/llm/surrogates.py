"""Replace personal data by surrogates: same entity, same surrogate; other entity, other surrogate.

Everything is DataFrame expressions. A surrogate is drawn from a keyed hash of the entity and laid
out like the original: phone and card numbers keep their punctuation, cards a right check digit, names
their title, gender, script and capitals. The different entities of the corpus are checked for collisions. Those that
lose get another draw, and only documents that hold one of them need a join.

A title reveals a person's names; they are then replaced wherever the document repeats them with a
capital, with or without a title.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

SECRET_SETTING = "spark.routerank.surrogates.secret"
_MALE = r"Mr|Herr|Monsieur|Sr|Señor|Sir|Г-н|г-н"
_FEMALE = r"Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Г-жа|г-жа"
_NEUTRAL = r"Mx|Dr|Prof"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|{_NEUTRAL})\.?"
# A possessive 's is no part of the name.
_NAME = r"\p{Lu}(?=['’\-]?[\p{L}\p{M}])[\p{L}\p{M}]*+(?:['’\-](?!s(?![\p{L}\p{M}]))[\p{L}\p{M}]++){0,5}"
_NAME_WORD = rf"(?<![\p{{L}}\p{{N}}]){_NAME}"
# Country calling codes; none begins another one.
_CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Access key ids, signed web tokens and mail service keys are shorter than other secrets or dotted.
_KEY_FORMATS = r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9_\-])|eyJ[\w\-]++\.[\w\-]++\.[\w\-]*+|SG\.[\w\-]{16,}+\.[\w\-]{16,}+"
# Kinds in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@(?:[\p{L}\p{N}\-]+\.)+\p{L}{2,24}",
    "person": rf"(?<![\p{{L}}\p{{N}}]){_TITLE} {_NAME}(?: {_NAME})?",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "secret": rf"(?<![A-Za-z0-9_\-])(?:{_KEY_FORMATS}"
    r"|(?=[A-Za-z_\-]*+\d)(?=[\d_\-]*+[A-Za-z])[A-Za-z0-9_\-]{24,}+)",
    # Not a version such as "version 10.2.3.4" or "v10.2.3.4".
    "ip": r"(?<![\d.])(?<!\b(?:[Vv]ersion|[Vv]\.?) ?)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?:(?<![\p{L}\p{N}])[Cc]ard(?: number| no\.?)?:? )?+(?<![\d\-])\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?!\d)",
    "ssn": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .\-]\d{4}|\d{3}[ .\-]\d{3}[ .\-]\d{4}"
    # With a trunk 0: area code and number, five pairs, or no separators at all.
    r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ \-]))\d{3,4}(?:[ \-]?\d{2,5}){1,2}"
    r"|0[1-9](?:[ .\-]\d{2}){4}|0[1-9]\d{8,9})(?!\d)",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every entity has a digit, an @, a title or a key's first letters; other texts are passed over quickly. The characters
# that can begin one are looked for first.
_MAY_HOLD = rf"(?=[\d@MHSFDPГгAe])(?:[\d@]|A[KS]IA|eyJ|SG\.|{_TITLE} \p{{Lu}})"
# Syllables of surrogate names, one per hexadecimal digit, by script.
SYLLABLES = {
    "latin": "ba be bo da de do ka ke la le ma mi na no ra ri",
    "cyrillic": "ба бе бо да де до ка ке ла ле ма ми на но ра ри",
    "greek": "βα βε βο δα δε δο κα κε λα λε μα μι να νο ρα ρι",
}
GENDER_ENDINGS = {
    "latin": {"f": "na", "m": "n", "x": "s"},
    "cyrillic": {"f": "на", "m": "н", "x": "с"},
    "greek": {"f": "να", "m": "νος", "x": "ς"},
}
_DIGIT_KINDS = ("card", "ssn", "phone")
# After so many draws a number gets one more digit, so that there are always free ones.
_DRAWS_PER_LENGTH = 8


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _fold(text: Column, step: Callable[[Column, Column, Column], Column]) -> Column:
    """Go through a text's characters from the left: ``step(total, character, place)``, from 0."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(places, F.lit(0), lambda total, place: step(total, F.substr(text, place, F.lit(1)), place))


def _card_sum(number: Column) -> Column:
    """The weighted digit sum of a card number; it ends in 0 if the check digit is right."""

    def step(total: Column, character: Column, place: Column) -> Column:
        digit = character.cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return _fold(F.reverse(number), step)


def _account_remainder(iban: Column) -> Column:
    """The remainder by 97 of an account number written in digits; it is 1 if the check digits are right."""

    def step(total: Column, character: Column, place: Column) -> Column:
        digit = character.rlike(r"^\d$")
        value = F.ascii(character) - F.when(digit, 48).otherwise(55)
        return (total * F.when(digit, 10).otherwise(100) + value) % 97

    return _fold(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), step)


def _kind(found: Column) -> Column:
    """The kind of a found entity: the first whose pattern matches it whole; NULL if it is none after all.

    Card and account numbers must have right check digits, unless the text calls the number a card. A secret must have a long run of mixed
    letters and digits, which titles in addresses and UUIDs don't have.
    """
    checks = {
        "card": lambda: found.rlike("^[Cc]ard") | (_card_sum(_digits(found)) % 10 == 0),
        "iban": lambda: _account_remainder(F.regexp_replace(found, " ", "")) == 1,
        "secret": lambda: found.rlike(rf"^(?:{_KEY_FORMATS})|(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{{16}}"),
    }
    chosen = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        matches = found.rlike(f"^(?:{pattern})$")
        if kind in checks:
            matches = F.when(matches, checks[kind]()).otherwise(False)
        chosen = F.when(matches, F.lit(kind)).otherwise(chosen)
    return chosen


def _dialling_prefix(found: Column) -> Column:
    """A phone number's digits before the national ones: calling code and trunk 0, as far as written."""
    dialled = F.regexp_replace(found, r"[^\d+]", "")
    return _digits(F.regexp_extract(dialled, rf"^(?:\+{_CALLING_CODE}0?|0?)", 0))


def _person_words(found: Column) -> Column:
    """The names behind the title, each as ``given:<gender>:<name>`` or ``family:<name>``."""
    gender = (
        F.when(found.rlike(rf"^(?:{_FEMALE})\b"), "f").when(found.rlike(rf"^(?:{_MALE})\b"), "m").otherwise("x")
    )
    words = F.slice(F.split(F.lower(found), " "), 2, 2)
    return F.when(
        F.size(words) == 2,
        F.array(F.concat(F.lit("given:"), gender, F.lit(":"), words[0]), F.concat(F.lit("family:"), words[1])),
    ).otherwise(F.array(F.concat(F.lit("family:"), words[0])))


def entity_keys(found: Column) -> Column:
    """What identifies an entity whatever its spelling: digits alone, or lower case; per name word.

    A phone number's are the national digits, so it is the same with and without its calling code.
    """
    return _bound(_kind(found), lambda kind: _keys_of_kind(found, kind))


def _keys_of_kind(found: Column, kind: Column) -> Column:
    value = (
        F.when(kind == "phone", F.substr(_digits(found), F.length(_dialling_prefix(found)) + 1))
        .when(kind.isin(*_DIGIT_KINDS), _digits(found))
        .otherwise(F.lower(F.when(kind == "iban", F.regexp_replace(found, " ", "")).otherwise(found)))
    )
    keys = F.when(kind == "person", _person_words(found)).otherwise(F.array(F.concat(kind, F.lit(":"), value)))
    return F.when(kind.isNotNull(), keys).otherwise(F.array().cast("array<string>"))


def _nibbles(key: Column, draw: Column, secret: str) -> Column:
    """Keyed hexadecimal digits, 128 of them, for an entity and the number of its draw."""
    return F.sha2(F.concat_ws("|", F.lit(secret), draw.cast("string"), key), 512)


def _decimal(nibbles: Column, count: Column) -> Column:
    """``count`` decimal digits out of hexadecimal ones, five for every four digits' worth."""
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(15)),
        lambda i: F.lpad((F.conv(F.substr(nibbles, i * 8 + 1, F.lit(8)), 16, 10).cast("long") % 10000).cast("string"), 4, "0"),
    )
    return F.left(F.array_join(groups, ""), count)


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _spelled(nibbles: Column, syllables: str) -> Column:
    """Eight syllables, one for each of the first hexadecimal digits: four billion names."""
    table = F.array(*[F.lit(s) for s in syllables.split()])
    places = [F.conv(F.substr(nibbles, F.lit(i), F.lit(1)), 16, 10).cast("int") for i in range(1, 9)]
    return F.concat(*[F.get(table, place) for place in places])


def _with_check_digit(body: Column) -> Column:
    return F.concat(body, ((10 - _card_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))


def surrogate_core(key: Column, draw: Column, secret: str) -> Column:
    """An entity's surrogate before it is laid out; different cores give different surrogates."""
    kind, value = F.substring_index(key, ":", 1), F.element_at(F.split(key, ":"), -1)
    nibbles = _nibbles(key, draw, secret)
    octets = [
        (F.conv(F.substr(nibbles, F.lit(i * 4 + 1), F.lit(4)), 16, 10).cast("long") % span + low).cast("string")
        for i, (low, span) in enumerate(((1, 223), (0, 256), (0, 256), (1, 254)))
    ]
    name = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        ending = F.lit("")
        for gender, letters in GENDER_ENDINGS[script].items():
            ending = F.when(key.startswith(f"given:{gender}:"), letters).otherwise(ending)
        name = F.when(_script(value) == script, F.concat(_spelled(nibbles, syllables), ending)).otherwise(name)
    letters = F.translate(F.left(nibbles, F.lit(12)), "0123456789", "ghijkmnpqr")
    number = _decimal(nibbles, F.length(value) + F.floor(draw / _DRAWS_PER_LENGTH).cast("int"))
    return (
        F.when(kind == "phone", F.regexp_replace(number, "^0", "5"))  # a 0 would read as a trunk 0
        .when(kind == "card", _bound(F.left(number, F.length(number) - 1), _with_check_digit))
        .when(kind.isin(*_DIGIT_KINDS), number)
        .when(kind == "email", F.concat(letters, F.lit("@example."), F.when(value.rlike(r"\.(com|net|org)$"), F.right(value, F.lit(3))).otherwise("org")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind.isin("given", "family"), name)
        .otherwise(nibbles)
    )


def _laid_out(found: Column, core: Column) -> Column:
    """Put the core's characters in place of the original's letters and digits, one by one.

    A digit stays a digit and a letter a letter, with its case; other characters stay. Digits that
    a number has beyond the original's follow at the end.
    """
    return _bound(core, lambda bound: _placed(found, bound))


def _placed(found: Column, core: Column) -> Column:
    return F.aggregate(
        F.split(found, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda acc, c: F.when(
            c.rlike(r"^[A-Za-z0-9]$"),
            F.struct(
                F.concat(acc["out"], _same_class(c, F.substr(core, (acc["at"] - 1) % F.length(core) + 1, F.lit(1)))).alias("out"),
                (acc["at"] + 1).alias("at"),
            ),
        ).otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["at"].alias("at"))),
        lambda acc: F.when(
            core.rlike(r"^\d+$"), F.concat(acc["out"], F.substr(core, acc["at"]))
        ).otherwise(acc["out"]),
    )


def _same_class(original: Column, drawn: Column) -> Column:
    digit = F.translate(drawn, "abcdef", "012345")
    letter = F.translate(drawn, "0123456789", "ghijkmnpqr")
    return F.when(original.rlike(r"\d"), digit).when(original.rlike("[a-z]"), letter).otherwise(F.upper(letter))


def surrogate(found: Column, draws: Column, secret: str) -> Column:
    """The replacement of a found entity. ``draws`` maps keys to their draw where it isn't the first."""
    return _bound(_kind(found), lambda kind: _surrogate_of_kind(found, kind, draws, secret))


def _drawn(key: Column, draws: Column, secret: str) -> Column:
    return surrogate_core(key, F.coalesce(draws[key], F.lit(0)), secret)


def _surrogate_of_kind(found: Column, kind: Column, draws: Column, secret: str) -> Column:
    cores = F.transform(_keys_of_kind(found, kind), lambda key: _drawn(key, draws, secret))
    return (
        F.when(kind.isNull(), found)
        .when(kind == "person", F.concat_ws(" ", F.substring_index(found, " ", 1), F.transform(cores, F.initcap)))
        .when(kind.isin("email", "ip"), cores[0])
        .when(kind == "phone", _laid_out(found, F.concat(_dialling_prefix(found), cores[0])))
        .when(kind == "card", F.concat(F.regexp_extract(found, r"^\D*", 0), _laid_out(F.regexp_replace(found, r"^\D+", ""), cores[0])))
        .when(kind == "iban", F.concat(F.left(found, F.lit(2)), _laid_out(F.substr(found, F.lit(3)), cores[0])))
        .otherwise(_laid_out(found, cores[0]))
    )


def _revealed_names(found: Column, draws: Column, secret: str) -> Column:
    """``word, name``: every name behind a title in lower case, and its surrogate."""
    people = F.filter(found, lambda f: f.rlike(rf"^{_TITLE} \p{{Lu}}"))
    return F.transform(
        F.array_distinct(F.flatten(F.transform(people, _person_words))),
        lambda key: F.struct(
            F.substring_index(key, ":", -1).alias("word"), F.initcap(_drawn(key, draws, secret)).alias("name")
        ),
    )


def _without_names(text: Column, names: Column) -> Column:
    """A stretch of text with the revealed names replaced; of people who share one, the first counts.

    A name right before another capitalized word that is no revealed name belongs to something else,
    such as a party or a street named alike, and stays.
    """
    gaps, words = F.split(text, _NAME_WORD, -1), F.regexp_extract_all(text, F.lit(_NAME_WORD), 0)
    looked_up = F.transform(
        words, lambda word: F.get(names["name"], F.array_position(names["word"], F.lower(word)).cast("int") - 1)
    )

    def replace(found: Column) -> Column:
        def pick(word: Column, i: Column) -> Column:
            part_of_other = (F.get(gaps, i + 1) == " ") & (i + 1 < F.size(words)) & F.get(found, i + 1).isNull()
            return F.concat(F.get(gaps, i), F.when(part_of_other, word).otherwise(F.coalesce(F.get(found, i), word)))

        return F.concat(F.array_join(F.transform(words, pick), ""), F.element_at(gaps, -1))

    return F.when(F.size(names) > 0, _bound(looked_up, replace)).otherwise(text)


def found_entities(text: Column) -> Column:
    """All entities of a whole text in order, repeats included; none for NULL."""
    found = F.regexp_extract_all(text, F.lit(ANY_ENTITY), 0)
    return F.when(text.rlike(_MAY_HOLD), found).otherwise(F.array().cast("array<string>"))


def colliding_draws(keys: DataFrame, secret: str) -> DataFrame:
    """``key, draw`` for entities whose first surrogate is taken by another or is a real entity.

    ``keys`` holds each key once. The smallest key of a clash keeps its surrogate and the others
    draw again, until all are different. That ends because every kind has far more surrogates than
    a corpus has entities.
    """
    kind = F.substring_index("key", ":", 1)
    taken = write_table(
        keys.select("key", F.lit(0).alias("draw"), surrogate_core(F.col("key"), F.lit(0), secret).alias("core")), "draws"
    )
    real = keys.select(kind.alias("kind"), F.element_at(F.split("key", ":"), -1).alias("core"))
    changed = None
    while True:
        named = taken.withColumn("kind", kind)
        first = named.groupBy("kind", "core").agg(F.min(F.struct("draw", "key")).alias("owner"), F.count("*").alias("n"))
        clashing = first.where("n > 1").join(named, ["kind", "core"]).where("key != owner.key").select("key", "draw")
        as_real = named.join(real, ["kind", "core"], "left_semi").select("key", "draw")
        again = write_table(clashing.union(as_real).distinct().toDF("key", "old"), "clashes")
        if again.isEmpty():
            return changed if changed is not None else again.select("key", F.col("old").alias("draw"))
        redrawn = again.select(
            "key", (F.col("old") + 1).alias("draw"),
            surrogate_core(F.col("key"), F.col("old") + 1, secret).alias("core"),
        )
        taken = write_table(taken.join(again.select("key"), "key", "left_anti").unionByName(redrawn), "draws")
        changed = taken.where("draw > 0").select("key", "draw")


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """The documents with every detected entity replaced; other columns and NULL texts stay.

    ``n_chars``, if present, is counted anew. Keep ``secret`` to get the same surrogates for other
    tables; without it they can't be traced back.
    """
    held = docs.select("doc_id", F.explode(F.array_distinct(found_entities(F.col("text")))).alias("found"))
    held = write_table(
        held.select("doc_id", F.explode(entity_keys(F.col("found"))).alias("key")).distinct(), "entities"
    )
    redrawn = colliding_draws(held.select("key").distinct(), secret)
    per_document = write_table(
        held.join(redrawn, "key").groupBy("doc_id").agg(
            F.map_from_entries(F.collect_set(F.struct("key", "draw"))).alias("draws")
        ),
        "redrawn",
    ).withColumnRenamed("doc_id", "_held_by")
    draws = F.coalesce(F.col("_draws"), F.create_map().cast("map<string,int>"))
    text = F.col("_row.text")
    between = F.split(text, ANY_ENTITY, -1)

    def join(found: Column, names: Column) -> Column:
        new = F.transform(found, lambda f: surrogate(f, draws, secret))
        return F.array_join(
            F.zip_with(between, new, lambda a, b: F.concat(_without_names(a, names), F.coalesce(b, F.lit("")))), ""
        )

    joined = _bound(
        found_entities(text),
        lambda found: _bound(_revealed_names(found, draws, secret), lambda names: join(found, names)),
    )
    changed = F.when(text.rlike(_MAY_HOLD), joined).otherwise(text)
    rows = docs.select(F.struct("*").alias("_row"))
    new = {"text": F.col("_text"), "n_chars": F.coalesce(F.length("_text").cast("long"), F.col("_row.n_chars"))} if "n_chars" in docs.columns else {"text": F.col("_text")}
    return (
        rows.join(per_document.withColumnRenamed("draws", "_draws"), F.col("_row.doc_id").eqNullSafe(F.col("_held_by")), "left")
        .select("_row", changed.alias("_text"))
        .select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
    )


def surrogate_secret(spark: SparkSession) -> str:
    """The key of all surrogates, from the session's ``spark.routerank.surrogates.secret``.

    Without that setting every call draws a new key, so nobody can trace surrogates back, and
    another run gives others.
    """
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The whole ``documents`` table with personal data and secrets replaced; see ``surrogate_secret``."""
    return replace_entities(read_table(spark, tables_dir, "documents"), secret or surrogate_secret(spark))
