"""Personal data and secrets in texts, replaced by keyed surrogates of the same kind.

Detected values get surrogates that keep their form: digits stay digits, letters
stay letters of the same case, a titled name keeps its title, gender and script,
a card number its check digit's validity.  One phone or card number has one
surrogate however it is spelled, and names are exchanged word by word, so who is
mentioned twice stays recognisable as one: "Mrs. Anna Smith", "Mrs Smith" and a
plain "Smith" in the same text share a family name.  The mapping depends on a
secret key.  Surrogates are checked against each other and against all real values,
and changed until every value has its own.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

TITLES = {"f": "Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа", "m": "Mr|Herr|Señor|Monsieur|Господин"}
#: Parts of a name that do not tell who is meant; surrogates keep them.
RANKS, PARTICLES = "Dr|Prof|St", "von|van|vom|zu|der|den|de|del|della|di|da|dos|du|la|las|los|le|ten|ter"
_IN_WORD = r"[\p{L}\p{M}\p{N}_]"
#: An initial or rank before more of the name, or a word with its particles (McDonald, O'Neill, Smith-Jones,
#: de la Cruz) but without the 's of "Smith's".  Another title starts another name.
_NAME_PART = (rf"(?:(?:\p{{Lu}}|{RANKS})\.(?=[ -]?(?:\p{{Lu}}|[dl]['’]\p{{Lu}}|(?:{PARTICLES}) ))|"
              rf"(?:(?:{PARTICLES}) )*+(?:[dl]['’])?(?!(?:{TITLES['f']}|{TITLES['m']})(?!{_IN_WORD}))\p{{Lu}}{_IN_WORD}*+"
              rf"(?:['’](?!(?:s|d|ll|ve|re)(?!{_IN_WORD}))\p{{L}}{_IN_WORD}*+|-\p{{L}}{_IN_WORD}*+)*+)")
#: A capitalised word, which may be the family name of someone named with a title elsewhere in the text.
PLAIN_NAME = (rf"(?<!{_IN_WORD})(?:[dl]['’])?\p{{Lu}}[\p{{L}}\p{{M}}]*+"
              rf"(?:['’](?!(?:s|d|ll|ve|re)(?!{_IN_WORD}))[\p{{L}}\p{{M}}]++)*+(?![0-9_])")
#: The country code of a phone number.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: What is looked for, in this order; the first kind that fits a place takes it.
KINDS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|"
              r"sk-[0-9A-Za-z]{20,})(?![0-9A-Za-z])",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z])\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])|"
             r"(?<![0-9A-Za-z])\+[0-9]{1,3}(?:[ /-]?\(?[0-9]{2,4}\)?){2,4}(?![0-9]|\.[0-9])|"
             r"(?<![0-9A-Za-z+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "name": rf"(?<!{_IN_WORD})(?:{TITLES['f']}|{TITLES['m']})\.? {_NAME_PART}(?:[ -]?+{_NAME_PART}){{0,20}}+",
}
#: All of them start a number or follow no letter or digit, which spares the search most places inside words.
ANY_KIND = rf"(?:(?<![0-9A-Za-z])|(?<![0-9])(?=[0-9]))(?:{'|'.join(KINDS.values())})"
#: Cheap to test, and true of every text that holds one of the above.
MAY_HOLD = rf"[0-9@]|{TITLES['f']}|{TITLES['m']}|AKIA|gh[a-z]_|sk-|[a-f]{{32}}|[A-F]{{32}}"
SYLLABLES = {"latin": ("ba de fi go lu ma ne ri so tu va be do fa ki lo", "na|ra|lia|sa", "n|r|lo|s"),
             "cyrillic": ("ба де фи го лу ма не ри со ту ва бе до фа ки ло", "на|ра|лия|са", "н|р|л|с")}
UNKNOWN_SURROGATE = "[removed]"
#: Draws after which a surrogate gets a digit more each time, as values of its length may all be taken.
SAME_LENGTH_DRAWS = 8


def _number(digest: Column, place: Column | int, below: int) -> Column:
    """A number under ``below`` from two hexadecimal digits of a digest."""
    at = F.pmod(F.lit(place) * 2 if isinstance(place, int) else place * 2, F.lit(126)) + 1
    return F.pmod(F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int"), F.lit(below))


def _disguised(value: Column, digest: Column, letters: str) -> Column:
    """Every digit and ASCII letter exchanged for another of its sort and case; the rest stays."""
    def other(char: Column, place: Column) -> Column:
        low = F.substring(F.lit(letters), _number(digest, place, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike("[0-9]"), _number(digest, place, 10).cast("string"))
                .when(char.rlike("[a-z]"), low).when(char.rlike("[A-Z]"), F.upper(low)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _passes_check(number: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(number, "[^0-9]", ""))


def _plain_number(value: Column) -> Column:
    """Whether a value only looks like a card number: its check sum is wrong."""
    return value.rlike(f"^(?:{KINDS['card']})$") & ~_passes_check(value)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _identity(value: Column, kind: Column) -> Column:
    """What all spellings of a value have in common; a phone number of country 1 may lack its code."""
    phone = F.when(value.rlike(r"^\+1"), F.expr("substring(digits, 2)")).otherwise(F.col("digits"))
    return F.when(kind == "phone", phone).when(kind == "card", F.col("digits")).otherwise(F.lower(value))


def _with_identity(values: DataFrame, value: str, name: str) -> DataFrame:
    return (values.withColumn("digits", _digits(F.col(value)))
            .withColumn(name, _identity(F.col(value), F.col("kind"))).drop("digits"))


def _in_form(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    def other(char: Column, place: Column) -> Column:
        nth = F.length(_digits(F.substring(form, F.lit(1), place + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, nth, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(form, ""), other), "")


def _card(digits: Column, digest: Column) -> Column:
    """Other digits, the last one such that the check sum is right."""
    body = _disguised(F.substring(digits, F.lit(1), F.length(digits) - 1), digest, "a")
    ends = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda x: x.cast("string")),
                    lambda end: _passes_check(F.concat(body, end)))
    return F.concat(body, F.get(ends, F.pmod(_number(digest, 60, 250), F.size(ends))))


def _name_word(value: Column, digest: Column, attempt: Column) -> Column:
    """A made-up name in the same script, a syllable longer with every attempt, so there are enough for all."""
    def made(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script][0].split()))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.get(
            parts, _number(digest, i, 16))), ""))
    return F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def _name_parts(names: DataFrame) -> DataFrame:
    """The words of every titled name ``value``: ``own`` text, what comes ``after``, and whether it ``stays``.

    Ranks and particles stay unless they end the name; initials are ``short``.
    """
    rest = F.expr(r"substring(value, length(regexp_extract(value, '^\\S+ ', 0)) + 1)")
    parts = names.select("value", F.posexplode(F.regexp_extract_all(rest, F.lit("([^ .-]+)([ .-]*)"), F.lit(0))).alias("at", "part"),
                         F.size(F.regexp_extract_all(rest, F.lit("([^ .-]+)([ .-]*)"), F.lit(0))).alias("n"))
    own, more = F.regexp_extract("part", "^[^ .-]+", 0), F.col("at") < F.col("n") - 1
    return parts.select("value", "at", own.alias("own"), F.regexp_extract("part", "[ .-]*$", 0).alias("after"),
                        more.alias("more"), (more & own.rlike(f"^(?:{RANKS}|{PARTICLES})$")).alias("stays"),
                        (more & (F.length(own) == 1)).alias("short"))


def _whole_names(parts: DataFrame, words: DataFrame) -> DataFrame:
    """Titled names put together from the surrogates of their ``words``, with their family names.

    Given names get an ending that suits the title; initials become the next letter but
    two, so different ones stay different.
    """
    letters = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]
    initial = F.translate("own", "".join(letters), "".join(x[3:] + x[:3] for x in letters))

    def ending(script: str) -> Column:
        female, male = (F.array(*map(F.lit, x.split("|"))) for x in SYLLABLES[script][1:])
        nth = F.pmod(F.crc32("surrogate"), F.lit(4)).cast("int")
        return F.when(F.col("value").rlike(f"^(?:{TITLES['f']})"), F.get(female, F.pmod(nth, F.size(female)))).otherwise(
            F.get(male, F.pmod(nth, F.size(male))))
    given = F.concat("surrogate", F.when(F.col("own").rlike(r"\p{IsCyrillic}"), ending("cyrillic")).otherwise(ending("latin")))
    new = (F.when(F.col("stays"), F.col("own")).when(F.col("short"), initial).when(F.col("more"), given)
           .otherwise(F.col("surrogate")))
    placed = parts.join(words.select(F.col("value").alias("own"), "surrogate"), "own", "left")
    title = F.regexp_extract("value", r"^\S+ ", 0)
    return (placed.groupBy("value")
            .agg(F.array_sort(F.collect_list(F.struct("at", F.concat(new, "after").alias("new")))).alias("parts"),
                 F.max_by(F.struct(F.col("own").alias("value"), "surrogate"), "at").alias("family"))
            .select("value", F.concat(title, F.array_join(F.col("parts.new"), "")).alias("surrogate"), "family"))


def _with_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Add the ``surrogate`` of each ``value`` by its ``kind``, ``known`` identity and ``attempt``."""
    def digest(what: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), "kind", what, "attempt"), 512)

    # columns of their own, else they are computed again for every letter
    value, country = F.col("value"), F.regexp_extract("value", COUNTRY, 0)
    digests = values.withColumns({"own": digest(F.col("known")), "country": country,
                                  "host": digest(F.lower(F.substring_index("value", "@", -1)))})
    digests = digests.withColumn("form", F.substring(value, F.length("country") + 1, F.length(value)))
    numbers = F.when(F.col("kind") == "card", _card(_digits(value), F.col("own"))).when(
        F.col("kind") == "phone", _disguised(_digits(F.col("form")), F.col("own"), "a"))
    numbers = digests.withColumn("numbers", numbers)
    made = numbers.withColumn("surrogate", _surrogate()).drop("own", "host", "country", "form", "numbers")
    return _with_identity(made, "surrogate", "shown")


def _surrogate() -> Column:
    own, value, kind = F.col("own"), F.col("value"), F.col("kind")
    letters = "abcdefghijklmnopqrstuvwxyz"
    domain = F.substring_index(value, "@", -1)
    longer = F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("x"), F.col("attempt")))
    mail = F.concat(_disguised(longer, own, letters), F.lit("@"),
                    _disguised(F.regexp_replace(domain, r"\.[A-Za-z]+$", ""), F.col("host"), letters),
                    F.when(domain.rlike("[a-z]"), ".example").otherwise(".EXAMPLE"))
    reserved = F.concat_ws(".", 240 + _number(own, 0, 15), *[_number(own, i, 256) for i in (1, 2, 3)])
    same = (F.when(kind == "address", reserved)
            .when(kind == "phone", F.concat("country", _in_form(F.col("form"), F.col("numbers"))))
            .when(kind == "card", _in_form(value, F.col("numbers")))
            .when(value.rlike("^[0-9A-Fa-f-]+$"), _disguised(value, own, "abcdef"))
            .otherwise(_disguised(value, own, letters)))
    more = F.repeat(F.lit("0"), F.greatest(F.col("attempt") - SAME_LENGTH_DRAWS, F.lit(0)))
    return (F.when(kind == "email", mail).when(kind == "word", _name_word(value, own, F.col("attempt")))
            .otherwise(F.concat(same, _disguised(more, own, letters))))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Give every row of ``values`` (distinct ``value`` strings) a ``surrogate``.

    Spellings of one value (case, the gaps in a phone or card number) count as one.
    Titled names also get ``family``, their last word and its surrogate.  Where two
    values got the same surrogate, or one got a real value, the later in order draws
    again; new draws get longer, so this ends however many values share a short form.
    """
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(F.col("value").rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    kinds = values.select("value", F.coalesce(kind, F.lit("secret")).alias("kind")).checkpoint()
    parts = _name_parts(kinds.where("kind = 'name'"))
    words = parts.where(~F.col("stays") & ~F.col("short")).select(F.col("own").alias("value"), F.lit("word").alias("kind"))
    named = _with_identity(kinds.where("kind != 'name'").union(words.distinct()), "value", "known")
    named = _with_surrogates(named.withColumn("attempt", F.lit(0)), key).checkpoint()
    while True:
        shown = named.select("kind", "known", "shown").distinct()
        owners = shown.groupBy("shown").agg(F.min(F.struct("kind", "known")).alias("owner"), F.count("*").alias("n"))
        shared = (shown.join(owners.where("n > 1"), "shown").where(F.struct("kind", "known") != F.col("owner"))
                  .select("kind", "known"))
        real = named.select(F.col("known").alias("shown")).distinct()
        again = shared.union(shown.join(real, "shown", "left_semi").select("kind", "known")).distinct().checkpoint()
        if again.isEmpty():
            break
        drawn = named.join(again.withColumn("more", F.lit(1)), ["kind", "known"], "left")
        drawn = drawn.withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0))).drop("more", "surrogate", "shown")
        named = _with_surrogates(drawn, key).checkpoint()
    whole = _whole_names(parts, named.where("kind = 'word'"))
    return named.where("kind != 'word'").select("value", "surrogate").unionByName(whole, allowMissingColumns=True)


def replace_personal_data(docs: DataFrame, text_column: str = "text", key: str | None = None) -> DataFrame:
    """``docs`` with every detected value in its texts replaced; other columns and all rows stay.

    Texts without such values, null and empty ones too, are returned as they are
    and never shuffled.  Numbers that only look like card numbers stay.  With the
    same ``key`` a value gets the same surrogate in every run, unless others took
    it; keep it secret, as whoever has it can test guesses.  By default every run
    draws a key of its own.
    """
    key = key or secrets.token_hex(32)
    checkpoint_root(docs.sparkSession)
    text = docs[text_column]
    holds = F.coalesce(text.rlike(MAY_HOLD) & text.rlike(ANY_KIND), F.lit(False))
    found = F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0))
    or_names = f"{ANY_KIND}|{PLAIN_NAME}"
    places = (docs.where(text.rlike(MAY_HOLD))
              .select(F.xxhash64(text).alias("row"), F.explode_outer(F.array_distinct(found)).alias("value"))
              .where(F.col("value").isNotNull() & ~_plain_number(F.col("value"))).distinct().checkpoint())
    surrogates = distinct_surrogates(places.select("value").distinct(), key)
    own = F.struct("value", "surrogate")
    by_text = (places.join(surrogates, "value")
               .withColumn("pair", F.explode(F.array_compact(F.array(own, "family")))).groupBy("row")
               .agg(F.map_from_entries(F.collect_set("pair")).alias("surrogates"),
                    F.bool_or(F.col("family").isNotNull()).alias("named")))
    named = F.coalesce(by_text["named"], F.lit(False))
    between = F.when(named, F.split(text, or_names, -1)).otherwise(F.split(text, ANY_KIND, -1))
    found = F.when(named, F.regexp_extract_all(text, F.lit(or_names), F.lit(0))).otherwise(found)
    new = F.transform(found, lambda value: F.coalesce(
        F.try_element_at(by_text["surrogates"], value),
        F.when(_plain_number(value) | value.rlike(f"^(?:{PLAIN_NAME})$"), value), F.lit(UNKNOWN_SURROGATE)))
    whole = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = docs.where(holds).join(by_text, F.xxhash64(text) == by_text["row"], "left")
    changed = changed.select(*[whole.alias(c) if c == text_column else docs[c] for c in docs.columns])
    return docs.where(~holds).union(changed)


def private_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates in place of personal data and secrets."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return replace_personal_data(docs.select("doc_id", "text"))
