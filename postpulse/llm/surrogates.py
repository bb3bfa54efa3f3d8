"""Replace personal data in texts by realistic surrogates, with column functions only.

E-mail addresses, phone, card, account and social-security numbers, IP
addresses, access secrets and names after a form of address or an introduction
("my name is") are found by one pattern; further mentions of such a name in the same text are found by its
words.  Each distinct value gets one surrogate for the whole corpus, derived
from a secret key, so mentions of one person stay connected across documents
and nobody without the key can derive the original.  A surrogate has the
format of its original: digits for digits, letters of the same case and
script for letters, punctuation kept.  Names keep gender and script, card
numbers their check sum, and numbers their country code.

Surrogates are checked for collisions: no two values share one, and none is
equal to a value that occurs in the corpus.  A value that loses a collision
draws again; each draw after the third is longer by one digit, or for names by
one syllable, so this ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.stored import written
from postpulse.sources.storage import ensure_checkpoint_dir

WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|госпожа"
MEN = "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|господин"
#: Before a name, but without a gender: titles, and how people introduce themselves.
ANYBODY = "Dr|Prof|Professor|[Mm]y name is|[Ii]ch heiße|[Mm]e llamo|[Jj]e m['’]appelle|[Мм]еня зовут"
_TITLE = rf"(?<![\p{{L}}\p{{N}}])(?:{WOMEN}|{MEN}|{ANYBODY})\.?[ ]"
_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = r"[0-9A-Fa-f]{1,4}"
_HEXES = rf"(?:{_HEX}(?::{_HEX}){{0,6}})?"

#: One word of a name, or an initial; a genitive's 's is not part of it.
_WORD = rf"{_EDGE}(?!(?:{WOMEN}|{MEN}|{ANYBODY}){_END})\p{{Lu}}[\p{{L}}\p{{M}}]*(?:['’](?!s{_END})[\p{{L}}\p{{M}}]+)*"
#: Words like "The" and "He" continue no name, and alone they mention nobody.
_NO_NAME = (r"(?!(?i:an|and|are|as|at|but|by|for|from|had|has|have|he|her|his|how|if|in|is|it|its|my|no|not|of|on|or|our|she|so|that|the"
            rf"|their|then|there|these|they|this|to|was|we|were|what|when|where|who|why|with|yes|you|your){_END})")
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|y)[ -]"
_NAME = rf"{_WORD}(?:(?:(?<={_EDGE}\p{{Lu}})\.[ ]?|[ ]|-)(?:{_PARTICLE}){{0,3}}{_NO_NAME}{_WORD})*"
#: A word that may mention somebody named elsewhere in the text.
_MENTION = rf"{_NO_NAME}(?=\p{{Lu}}[\p{{L}}\p{{M}}'’]){_WORD}"

#: What is replaced, by kind; the first pattern that a value fits names its kind.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:])(?={_HEX}:|::)(?=[A-Fa-f:]{{0,39}}\d|(?:[A-Fa-f]{{1,4}}::?){{3}})"
            rf"(?:(?:{_HEX}:){{7}}{_HEX}|{_HEXES}::{_HEXES})(?![\p{{L}}\p{{N}}:])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}"
             r"|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}|(?<![\d.,-])(?<!\d[ ])(?:\d{3}[ ]\d{3}[ ]\d{4}"
             r"|(?=0|\(0)(?=\(?\d(?:[ )]{0,2}\d){8,12}(?![ ]?\d))(?:0\d{1,4}|\(0\d{1,4}\))(?:[ ]\d{2,8}){1,4}))(?!\d)",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?!\d)",
    "iban": rf"{_EDGE}[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?{_END}",
    "secret": rf"(?:{_EDGE}(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|(?:AKIA|gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9_-]{{16,}}){_END}"
              r"|(?<=[\"'=: ])(?=[A-Za-z0-9+/_.=-]{8})(?<=(?i:token|secret|password|passwd|api.?key|access.?key)"
              r"[\"']?[ ]{0,3}[:=][ ]{0,3}[\"']?)[A-Za-z0-9+/_.=-]+)",
    "name": rf"(?=\p{{Lu}})(?<={_TITLE}){_NAME}",
}
PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())
#: Every value has one of these, and most texts have none.
_HINT = rf"[@\d]|::|{WOMEN}|{MEN}|{ANYBODY}|(?i:token|secret|passw|key)"

_SYLLABLES = {"latin": ["ba", "del", "fin", "gar", "hol", "ken", "lor", "mar", "nel", "per", "ros", "sten", "tor", "ver", "wil", "zan"],
              "cyrillic": ["бар", "вол", "гор", "дем", "зим", "кор", "лук", "мед", "нов", "пет", "рог", "сад", "тих", "ура", "фед", "юрь"],
              "greek": ["βα", "γορ", "δημ", "ζαν", "θεο", "καλ", "λαμ", "μαρ", "νικ", "παν", "ραφ", "σοφ", "ταλ", "φιλ", "χρη", "ψαρ"]}
_ENDINGS = {"latin woman": ["a", "ia", "ina", "elle"], "latin man": ["o", "us", "ert", "in"],
            "latin person": ["en", "is", "or", "ey"],
            "cyrillic woman": ["ова", "ева", "ина", "ская"], "cyrillic man": ["ов", "ев", "ин", "ский"], "cyrillic person": ["ко", "ых", "дзе", "ян"],
            "greek woman": ["ου", "άκη", "ίδου", "έα"], "greek man": ["ος", "άκης", "ίδης", "έας"], "greek person": ["ι", "ω", "ις", "υ"]}
PEOPLE = ("woman", "man", "person")


def _array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _number(digest: Column, place: Column | int) -> Column:
    """A number below 65,536 from the digest's ``place``-th group of four hexadecimal digits."""
    return F.conv(F.substring(digest, (F.lit(place) % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(_array(values), number % len(values) + 1)


def _same_format(text: Column, digest: Column, keep: Column | int = 0) -> Column:
    """Characters drawn from the digest, each of the original's class; the first ``keep`` stay."""
    hexadecimal = text.rlike("^[0-9a-f]+$") | text.rlike("^[0-9A-F]+$") | text.rlike("^[0-9A-Fa-f]*:[0-9A-Fa-f:]*$")
    classes = [("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
               (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"), (r"\p{L}", "áàâäçéèêëíìîïñóòôöúùûü")]

    def draw(char: Column, place: Column) -> Column:
        # Past the digest's length its groups are used again, each time shifted by another amount.
        number = _number(digest, place) + (place / 31).cast("int") * 7919
        drawn = F.when(place < keep, char)
        for pattern, letters in classes:
            size = F.when(hexadecimal & (pattern != "[0-9]"), 6).otherwise(len(letters)) if "a-z" in pattern.lower() else F.lit(len(letters))
            drawn = drawn.when(char.rlike(pattern), F.substring(F.lit(letters), number % size + 1, F.lit(1)))
        return drawn.otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _check_sum(text: Column) -> Column:
    """Sum of a card number's digits, every second from the right doubled; valid numbers give a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(text, r"\D", ""), ""))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + (d.cast("int") / 5).cast("int")))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate that ``kind`` and ``value`` draw in this attempt."""
    kind, value = F.col("kind"), F.col("value")
    seed = lambda text, *more: F.sha2(F.concat_ws("\u0000", F.lit(key), text, *[F.lit(str(m)) for m in more]), 512)
    digest = seed(value, attempt)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host, top = F.regexp_replace(domain, r"\.[^.]*$", ""), F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    octets = F.concat_ws(".", *[(_number(digest, i) % 254 + 1).cast("string") for i in range(4)])
    number = _same_format(value, digest, 1)
    body = F.regexp_replace(number, r"\d$", "")
    fixed = F.concat(body, (_check_sum(value) - _check_sum(F.concat(body, F.lit("0"))) + 200) % 10)
    # Short names run out in a large corpus, so later draws have more syllables.
    syllables = 3 + max(0, attempt - 2)
    names = F.lit(None).cast("string")
    written_in = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    for form, endings in _ENDINGS.items():
        script, gender = form.split()
        made = F.initcap(F.concat(*[_pick(_SYLLABLES[script], _number(digest, i)) for i in range(syllables)],
                                  _pick(endings, _number(digest, syllables))))
        names = F.coalesce(names, F.when((kind == gender) & (written_in == script), made))
    drawn = (F.when(kind == "email", F.concat(_same_format(local, digest), F.lit("@"), _same_format(host, seed(domain)), top))
             .when(kind == "ip", octets).when(kind == "card", fixed)
             .when(kind == "phone", _same_format(value, digest, F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|", 0))))
             .when(kind == "iban", _same_format(value, digest, 2)).when(kind.isin(*PEOPLE), names)
             .otherwise(_same_format(value, digest)))
    extra = attempt - 2
    if extra <= 0:
        return drawn
    longer = F.concat(_same_format(F.lit("7" * extra), seed(value, "more", attempt)), drawn)
    return F.when(kind.isin(*PEOPLE), drawn).otherwise(longer)


def _initial(letter: Column, name: Column, key: str) -> Column:
    """Another letter for an initial, the same one wherever the whole name is the same."""
    number = _number(F.sha2(F.concat_ws("\u0000", F.lit(key), name, letter), 512), 0)
    other = lambda letters: F.substring(F.lit(letters), (F.instr(F.lit(letters), letter) + number % (len(letters) - 1)) % len(letters) + 1, F.lit(1))
    return F.when(letter.rlike(r"\p{IsCyrillic}"), other("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")).when(
        letter.rlike(r"\p{IsGreek}"), other("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")).otherwise(other("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _values(text: Column, key: str) -> Column:
    """``before, kind, value`` of each value in the text, with the text before it; the last one holds the text's end only.

    A name gives one value for each word.  Initials (kind ``initial``) are
    surrogates already.  In texts with names all other capitalised words are
    values of the kind ``word``, which may mention one of these names.
    """
    marked = lambda before, kind, value: F.struct(before.alias("before"), kind.alias("kind"), value.alias("value"))

    def one(piece: Column, value: Column) -> Column:
        title, kind = F.right(piece, F.lit(16)), F.lit(None).cast("string")
        for name in ("email", "ip", "ipv6", "ssn", "phone", "card", "iban"):
            kind = F.coalesce(kind, F.when(value.rlike(f"^(?:{KINDS[name]})$"), F.lit(name)))
        gender = F.when(title.rlike(rf"(?:{WOMEN})\.?[ ]$"), "woman").when(title.rlike(rf"(?:{MEN})\.?[ ]$"), "man").when(
            title.rlike(rf"(?:{ANYBODY})\.?[ ]$"), "person")
        return marked(piece, F.when(value.isNotNull(), F.coalesce(kind, gender, F.lit("secret"))), value)

    def by_word(v: Column) -> Column:
        before, kind, value = v["before"], v["kind"], v["value"]
        person, pair = kind.isin(*PEOPLE), lambda k, w: F.struct(k.alias("kind"), w.alias("value"))
        words = F.transform(F.regexp_extract_all(value, F.lit(_WORD), F.lit(0)), lambda w: pair(
            F.when(F.length(w) == 1, "initial").otherwise(kind), F.when(F.length(w) == 1, _initial(w, value, key)).otherwise(w)))
        mentions = F.transform(F.regexp_extract_all(before, F.lit(_MENTION), F.lit(0)), lambda w: pair(F.lit("word"), w))
        between = F.split(value, _WORD, -1)
        rests = F.split(before, _MENTION, -1)
        return F.zip_with(F.when(person, F.concat(rests, F.slice(between, F.lit(2), F.size(between) - 2))).otherwise(rests),
                          F.concat(mentions, F.when(person, words).otherwise(F.array(pair(kind, value)))),
                          lambda b, w: marked(b, w["kind"], w["value"]))

    found = F.zip_with(F.split(text, PATTERN, -1), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), one)
    return F.when(text.rlike(KINDS["name"]), F.flatten(F.transform(found, by_word))).otherwise(found)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for the distinct ``kind, value`` rows, without collisions."""
    open_values = values.checkpoint()
    originals = open_values.select("kind", F.col("value").alias("surrogate"))
    taken, attempt = None, 0
    while True:
        drawn = open_values.withColumn("surrogate", _surrogate(key, attempt)).checkpoint()
        used = originals if taken is None else originals.unionByName(taken.select("kind", "surrogate"))
        winners = (drawn.join(used, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate")
                   .agg(F.min("value").alias("value")).select("kind", "value", "surrogate").checkpoint())
        taken = winners if taken is None else taken.unionByName(winners)
        open_values = open_values.join(winners, ["kind", "value"], "left_anti").checkpoint()
        if open_values.limit(1).count() == 0:
            return taken
        attempt += 1


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """The documents with surrogates for personal data in ``text_column``.

    All rows and columns stay as they are otherwise, null and empty texts
    included; ``count_column``, if named, is added (or replaced) and holds the
    number of replacements.  Only texts that hold personal data are shuffled.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.col(text_column)
    has = F.coalesce(text.rlike(_HINT) & text.rlike(PATTERN), F.lit(False))
    counted = lambda n: [n.cast("int").alias(count_column)] if count_column else []
    names = [c for c in documents.columns if c != count_column]

    # Stored, so that values are found once although two joins read them.
    rows = written(documents.where(has).select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.sha2(text, 256).alias("mark"), _values(text, key).alias("values")))
    # Equal texts hold equal values at equal places, so copies are looked up once.
    places = (rows.select("mark", F.posexplode("values").alias("place", "v")).where("v.kind is not null")
              .select("mark", "place", "v.kind", "v.value").distinct().checkpoint())
    # A word alone stands for the person whom the text first names by it.
    people = places.where(F.col("kind").isin(*PEOPLE)).groupBy("mark", "value").agg(F.min_by("kind", "place").alias("person"))
    mentions = (places.where("kind = 'word'").join(people, ["mark", "value"], "left")
                .select("mark", "place", F.coalesce("person", "kind").alias("kind"), "value"))
    places = places.where("kind != 'word'").unionByName(mentions)
    surrogates = assign_surrogates(places.where(~F.col("kind").isin("word", "initial")).select("kind", "value").distinct(), key)
    by_text = (places.join(surrogates, ["kind", "value"], "left").groupBy("mark")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("surrogate", "value").alias("new")))), lambda s: s["new"]).alias("new"),
                    F.count_if(F.col("kind") != "word").alias("replaced")))
    replaced = F.array_join(F.transform(F.col("values"), lambda v, i: F.concat(
        v["before"], F.coalesce(F.get(F.col("new"), i), F.lit("")))), "")
    changed = rows.join(by_text, "mark").select(
        *[(replaced if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in names], *counted(F.col("replaced")))
    kept = documents.where(~has).select(*[F.col(f"`{c}`") for c in names], *counted(F.lit(0)))
    return kept.unionByName(changed)
