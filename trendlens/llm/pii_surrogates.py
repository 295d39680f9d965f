"""Keyed replacement of personal data by surrogates of the same kind and form.

A detected entity is replaced by one that a secret key derives from it: letters become
letters of the same script and case, digits digits, octets valid octets, and a given
name one of the gender that a title tells. One entity has one surrogate wherever it
occurs, however it is written. Each word of a name is an entity of its own, so full and
short mentions of a person agree; a title shows which words of a text are names, and the
text's other mentions of them are then replaced too. Two entities never share a surrogate: they are
compared over the whole corpus, and those that meet each other or a real entity are
derived anew until none does. Later attempts draw from more and more surrogates, longer
ones too, so that there are enough for any number of entities of one form.

All steps are column expressions and joins. The table of distinct entities is small
beside the texts, and texts that hold nothing are returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.workspace import Workspace

_DATE = r"(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)"
_GROUPS = r"\d{2,4}(?:[ -]?\d{2,4}){1,3}"
#: Phone numbers without a country code. Those without an area code look like any number.
NATIONAL = (
    # (743) 555-3824, 8 (495) 123-45-67, (030) 123456; no year, and no thousands after a number in brackets
    rf"(?:[178][ .-]?)?\((?:0\d{{1,4}}|(?!(?:19|20)\d\d\))[1-9]\d{{2,4}})\)[ .-]?(?!{_DATE})(?=(?:[ .-]?\d){{6}})(?:\d{{3}}\.\d{{4}}|{_GROUPS})",
    r"\([1-9]\d\) ?\d{4,5}-\d{4}",
    # 743-555-3824, 743.555.3824, 1 743 555 3824
    r"(?:1[ .-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|[2-9]\d\d [2-9]\d\d[ -])\d{4}",
    # 495 123-45-67, 8 495 123 45 67
    r"(?:8[ -])?\d{3}[ -]\d{3}-\d\d-\d\d|8[ -]\d{3}[ -]\d{3} \d\d \d\d",
    # 01 23 45 67 89, 0171/2345678, 020 7946 0958
    rf"0\d(?:[ .-]\d\d){{4}}|(?!{_DATE})(?=0(?:[ /-]?\d){{8}})0\d{{1,4}}[ /-](?!{_DATE}){_GROUPS}",
)
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Patterns by kind; at one place the first that fits counts. Cards stand for all account
#: numbers, bank and social security ones included.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
    rf"|(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "card": r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}|\d{3}-\d\d-\d{4})(?![\d-])"
    r"|\b[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,6}(?: ?\d{1,3})?\b",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)"
    rf"|(?<![\w+])(?<!\d[.-])(?:{'|'.join(NATIONAL)})(?!\d|[.-]\d)",
    "man": rf"\b(?:Mr\.?|Herr|Monsieur|Señor|господин) {_NAME}(?: {_NAME})?",
    "woman": rf"\b(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|госпожа) {_NAME}(?: {_NAME})?",
}
#: Kinds that a title shows.
NAMES_BY_TITLE = ("man", "woman")
#: A cheap sign that a text may hold an entity.
_HINT = r"@|::|(?:[0-9A-Fa-f]{1,4}:){3}|\d[\d ()./-]{5,}\d|\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señora?|господин|госпожа)\b"
#: Characters that are replaced by others of their own row.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
#: Given names by script and gender.
NAMES = {
    ("latin", "man"): "adam bruno carl david erik felix gustav hugo ivan jonas karl leon martin nils oskar paul",
    ("latin", "woman"): "anna berta clara dora emma flora greta helena ida julia karla laura maria nora olga paula",
    ("cyrillic", "man"): "антон борис виктор глеб денис егор иван кирилл леонид максим никита олег павел роман сергей тимур",
    ("cyrillic", "woman"): "анна вера галина дарья елена жанна зоя ирина клара лариса мария нина ольга полина раиса софья",
}
#: Attempts at surrogates as long as the entity; each later one adds a character.
SAME_LENGTH = 3
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ge ka ke la le lo ma me mo na ne no pa pe ra re ro sa se ta te va ve",
    "cyrillic": "ба бе бо да де до га ге ка ке ла ле ло ма ме мо на не но па пе ра ре ро са се та те ва ве зо ми ну",
}


def _pick(words: str, seed: Column, place: int) -> Column:
    options = F.array(*(F.lit(w) for w in words.split()))
    return F.get(options, F.pmod(F.xxhash64(seed, F.lit(place)), F.size(options)).cast("int"))


def _phone_digits(raw: Column) -> Column:
    """The digits of a phone number, with the country code if the form tells it."""
    digits = F.regexp_replace(raw, r"\D", "")
    national = ~raw.startswith("+") & (F.length(digits) == 10) & ~digits.startswith("0")
    pairs = raw.rlike(r"\d[ -]\d\d[ -]\d\d$")
    return (
        F.when(national & pairs, F.concat(F.lit("7"), digits))
        .when(national & raw.rlike(r"\d{3}[ .-]?\d{4}$"), F.concat(F.lit("1"), digits))
        .when(raw.startswith("8") & pairs & (F.length(digits) == 11), F.concat(F.lit("7"), F.substring(digits, 2, 10)))
        .otherwise(digits)
    )


def _letters(text: Column, seed: Column) -> Column:
    """Each letter or digit replaced by one of the same alphabet."""

    def other(c: Column, i: Column) -> Column:
        out = F.when(F.lit(False), c)
        for row in ALPHABETS:
            k = F.pmod(F.xxhash64(seed, i), F.lit(len(row))).cast("int") + 1
            out = out.when(F.instr(F.lit(row), c) > 0, F.substring(F.lit(row), k, F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _octets(text: Column, seed: Column, same_length: bool) -> Column:
    """An address with octets of the same numbers of digits, or of any."""

    def other(c: Column, i: Column) -> Column:
        draw = F.xxhash64(seed, i)
        if not same_length:
            return (F.pmod(draw, F.lit(223)) + 1).cast("string")
        small, middle, large = (F.pmod(draw, F.lit(n)) + least for n, least in ((9, 1), (90, 10), (124, 100)))
        return F.when(F.length(c) == 1, small).when(F.length(c) == 2, middle).otherwise(large).cast("string")

    return F.array_join(F.transform(F.split(text, r"\."), other), ".")


def _groups(text: Column, seed: Column) -> Column:
    """An address of hexadecimal groups with other groups."""

    def other(c: Column, i: Column) -> Column:
        return F.when(c == "", c).otherwise(F.lower(F.hex(F.pmod(F.xxhash64(seed, i), F.lit(0xFFFF)) + 1)))

    return F.array_join(F.transform(F.split(text, ":"), other), ":")


def _name(text: Column, gender: str | None, seed: Column, attempt: int) -> Column:
    """A given name of a gender, or an invented surname. Given names that run out are
    invented, too."""

    def of(script: str) -> Column:
        invented = F.concat(*(_pick(_SYLLABLES[script], seed, k) for k in range(1, 5 + attempt)))
        return _pick(NAMES[script, gender], seed, 0) if gender and attempt < SAME_LENGTH else invented

    return F.when(text.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def _surrogate(kind: Column, name: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity, in plain form, at one attempt.

    Additional characters stand before a mail address and after a number."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, name, F.lit(str(attempt))), 256)
    more = max(0, attempt + 1 - SAME_LENGTH)
    digits = F.concat(name, F.lit("0" * more))
    phone = F.concat(F.substring(name, F.lit(1), F.lit(1)), _letters(F.substring(digits, F.lit(2), F.length(digits)), seed))
    ending = r"\.[^.]+$"
    address = F.concat(F.lit("a" * more), F.regexp_replace(name, ending, ""))
    email = F.concat(_letters(address, seed), F.regexp_extract(name, ending, 0))
    ip = F.when(name.contains(":"), _groups(name, seed)).otherwise(_octets(name, seed, not more))
    out = F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone)
    for gender in ("man", "woman"):
        out = out.when(kind == gender, _name(name, gender, seed, attempt))
    return out.when(kind == "card", _letters(digits, seed)).otherwise(_name(name, None, seed, attempt))


def _in_form(raw: Column, kind: Column, name: Column, plain: Column) -> Column:
    """A plain surrogate in the form of the text that it replaces."""
    unsaid = F.length(name) - F.length(F.regexp_replace(raw, r"\D", ""))  # digits of a country code
    more = F.length(plain) - F.length(raw)

    def digit(c: Column, i: Column) -> Column:
        place = unsaid + F.length(F.regexp_replace(F.substring(raw, F.lit(1), i + 1), r"\D", ""))
        stays = ~c.rlike(r"\d") | ((kind == "phone") & (place == 1))
        return F.when(stays, c).otherwise(F.substring(plain, place, F.lit(1)))

    def cased(c: Column, i: Column) -> Column:
        own = F.substring(plain, more + i + 1, F.lit(1))
        return F.when(c != F.lower(c), F.upper(own)).otherwise(own)

    email = F.concat(F.substring(plain, F.lit(1), more), F.array_join(F.transform(F.split(raw, ""), cased), ""))
    number = F.concat(F.array_join(F.transform(F.split(raw, ""), digit), ""), F.substring(plain, F.length(name) + 1, F.length(plain)))
    return (
        F.when(kind.isin("man", "woman", "surname"), F.initcap(plain))
        .when(kind == "email", email)
        .when(kind.isin("phone", "card"), number)
        .otherwise(plain)
    )


def _distinct_surrogates(names: DataFrame, key: str, space: Workspace) -> DataFrame:
    """(kind, name, plain): a surrogate for each entity, shared by no other entity and
    equal to none of them."""
    settled, open_names, attempt = None, names, 0
    while True:
        drawn = open_names.withColumn("plain", _surrogate(F.col("kind"), F.col("name"), key, attempt))
        first = drawn.groupBy("kind", "plain").agg(F.min("name").alias("name"))
        first = first.join(names.select("kind", F.col("name").alias("plain")), ["kind", "plain"], "left_anti")
        if settled is not None:
            first = first.join(settled.select("kind", "plain"), ["kind", "plain"], "left_anti")
        first = space.store(first.select("kind", "name", "plain"), f"settled_{attempt}")
        settled = first if settled is None else settled.unionByName(first)
        open_names = space.store(open_names.join(first, ["kind", "name"], "left_anti"), f"open_{attempt}")
        attempt += 1
        if open_names.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """``docs`` with the personal data in its text replaced, and nothing else changed.

    Mail and network addresses, card, account and phone numbers are replaced, and so are
    names after a title with all other mentions of their words in the same text. The same ``key`` gives the same surrogates in every run, as long as no
    two of them meet. Null and empty texts stay as they are, repeated rows stay
    repeated, and an empty table gives an empty result; other columns may have any
    name."""
    space = Workspace(docs.sparkSession, "replace_personal_data")
    text = F.col(f"`{text_col}`")
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())

    hinted = F.coalesce(text.rlike(_HINT), F.lit(False))

    # Entities belong to a text, not to a row: copies of it need no search of their own.
    held = docs.where(hinted).select(F.sha2(text, 256).alias("sha"), text.alias("text"))
    hits = held.select("sha", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("at", "raw"))
    hits = space.store(hits.distinct(), "hits")
    kind = F.lit("email")
    for own in reversed(PATTERNS):
        kind = F.when(F.col("raw").rlike(f"^(?:{PATTERNS[own]})$"), own).otherwise(kind)
    hits = hits.withColumn("kind", kind)

    # Words of titled names, and a search for all mentions of them in their texts.
    titled = F.col("kind").isin(*NAMES_BY_TITLE)
    name_words = F.split(F.regexp_replace("raw", r"^\S+ ", ""), " ")
    parts = F.transform(name_words, lambda w, i: F.struct(w.alias("raw"), F.when(i == F.size(name_words) - 1, "surname").otherwise(F.col("kind")).alias("kind")))
    words = hits.where(titled).select("sha", F.inline(parts)).groupBy("sha", "raw").agg(F.min("kind").alias("kind"))
    words = space.store(words, "words")
    longest_first = F.transform(F.reverse(F.array_sort(F.collect_list("raw"))), lambda w: F.concat(F.lit(r"\Q"), w, F.lit(r"\E")))
    known = words.groupBy("sha").agg(F.concat(F.lit(r"(?<![\p{L}\d])(?:"), F.array_join(longest_first, "|"), F.lit(r")(?![\p{L}\d])")).alias("names"))
    known = space.store(known, "known")
    untitled = "|".join(f"(?:{p})" for own, p in PATTERNS.items() if own not in NAMES_BY_TITLE)
    search = F.concat(F.lit(untitled + "|"), F.col("names"))
    named = held.join(known, "sha").select("sha", F.posexplode(F.regexp_extract_all("text", search, F.lit(0))).alias("at", "raw")).distinct()
    named = named.join(words, ["sha", "raw"], "left").withColumn("kind", F.coalesce("kind", kind))
    hits = space.store(hits.join(known, "sha", "left_anti").unionByName(named), "mentions")

    name = (
        F.when(F.col("kind") == "phone", _phone_digits(F.col("raw")))
        .when(F.col("kind") == "card", F.regexp_replace("raw", r"\D", ""))
        .otherwise(F.lower("raw"))
    )
    forms = space.store(hits.select("raw", "kind").distinct().withColumn("name", name), "forms")
    plain = _distinct_surrogates(forms.select("kind", "name").distinct(), key, space)
    new = _in_form(*(F.col(c) for c in ("raw", "kind", "name", "plain")))
    formed = forms.join(plain, ["kind", "name"]).select("raw", "kind", new.alias("new"))
    changes = hits.join(formed, ["raw", "kind"]).groupBy("sha").agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("found"))
    changes = space.finish(changes.join(known, "sha", "left").withColumn("search", F.coalesce(search, F.lit(pattern))).drop("names"))

    row = docs.select(F.struct("*").alias("row"), text.alias("text"), hinted.alias("hinted"))
    changed = row.where("hinted").withColumn("sha", F.sha2("text", 256)).join(changes, "sha", "left")
    gaps = F.split("text", F.col("search"), -1)
    filled = F.zip_with(gaps, F.col("found.new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    new_text = F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(filled, ""))
    changed = changed.select(F.col("row").withField(f"`{text_col}`", new_text).alias("row"))
    return row.where("not hinted").select("row").unionByName(changed).select("row.*")
