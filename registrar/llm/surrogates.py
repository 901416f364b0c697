"""Personal data replaced by surrogates of the same kind.

Mail addresses, phone and card numbers, network addresses, access tokens and
names after a title are found by patterns. Phone numbers may be international
or national ones, and a name runs over all capitalised words. Each distinct entity gets one
keyed surrogate, the same in all documents, so references to one person stay
references to one person. Surrogates keep the entity's format (and a card
number its check sum), and those of names its gender and script. Surrogates
that two entities share, or that are entities themselves, are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import stage
from registrar.operators.joins import left_join_nullable

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
TITLES = (
    r"(?:Mrs?|Ms|Miss|Mx|Sir|Dr|Prof|Professor|Doctor|Herrn?|Frau|Fräulein|Professorin|Doktor"
    r"|M(?=\. )|Mme|Mlle|[Mm]onsieur|[Mm]adame|[Mm]ademoiselle|[Dd]octeure?|[Pp]rofesseure?"
    r"|[Ss]eñor(?:a|ita)?|Sra?|Srta|Dra|[Dd]on|[Dd]oña|[Dd]octora|[Pp]rofesora?"
    r"|[Гг]-н|[Гг]-жа|[Гг]осподин|[Гг]оспожа|[Дд]октор|[Пп]рофессор)"
)
# One or more titles, as in "Frau Prof. Dr.".
TITLED = rf"(?:{TITLES}(?:\. ?| ))++"
# A capitalised word, also with inner capitals, apostrophes and hyphens, or initials.
WORD = r"\p{Lu}(?:['’]\p{L})?[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
NAME = rf"(?:(?:\p{{Lu}}\.)*+{WORD}|(?:\p{{Lu}}\.)++)"
PARTICLES = r"(?:(?:von|van|vom|zu|zum|zur|de|del|della|der|den|des|di|da|dos|du|la|las|le|los|ten|ter|bin|ibn|al|el) )*+"
# International numbers have 8 to 15 digits, and those of some countries a fixed number.
GAP = r"[ \u00a0\u202f.()/-]{0,3}"
PHONES = [
    rf"(?:\+|(?<!\d[.,])00)(?:[17](?:{GAP}\d){{10}}|3[34](?:{GAP}\d){{9}}|[1-9](?:{GAP}\d){{7,14}})",
    # 555-010-1234, (495) 010-12-34
    r"(?:8[ -]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-](?:\d{4}|\d\d[ .-]\d\d)",
    # 06 12 34 56 78
    r"(?<!\d[.,])0[1-9](?<pair>[ .-]?)\d\d(?:\k<pair>\d\d){3}",
    # 030 1234567, (0171) 123 45 67, 089/12 34 56
    r"(?<!\d[.,])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?| ?- ?| ))"
    r"(?:\d{3,4}[ -]\d{3,4}|\d{3}[ -]\d\d[ -]\d\d|\d\d(?:[ -]\d\d){2,3}|\d{5,8})",
    # 01711234567
    r"(?<!\d[.,])01[5-7]\d{8,9}",
    # 612 345 678, 612 34 56 78, 91 234 56 78; round and longer numbers are amounts
    r"(?<!\d[ .,])(?:[6-9]\d\d(?<triple>[ -])\d{3}\k<triple>(?!000)\d{3}(?![ .,]\d{3})"
    r"|[6-9]\d\d \d\d \d\d \d\d|[89]\d \d{3} \d\d \d\d)",
]
PATTERNS = {
    "mail": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "card": r"(?<![\p{L}\d])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\d])",
    "phone": rf"(?<![\p{{L}}\d])(?:{'|'.join(PHONES)})(?!\d)",
    "token": r"(?<![\p{L}\d])(?:[0-9a-f]{32,128}|AKIA[0-9A-Z]{16})(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}}){TITLED}{PARTICLES}{NAME}(?: {PARTICLES}{NAME})*+",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What every entity has: a digit, an @, a title, or a token's letters.
HINT = rf"[@\d]|{TITLES}|[a-f]{{32}}|AKIA"
WOMAN = (
    r"^(?:Mrs|Ms|Miss|Frau|Fräulein|Professorin|Mme|Mlle|[Mm]adame|[Mm]ademoiselle|[Dd]octeure|[Pp]rofesseure"
    r"|[Ss]eñor(?:a|ita)|Sra|Srta|Dra|[Dd]oña|[Dd]octora|[Pp]rofesora|[Гг]-жа|[Гг]оспожа)(?!\p{L})"
)
GIVEN = {
    ("latin", "woman"): "Anna Clara Elena Julia Laura Maria Nora Sofia",
    ("latin", "man"): "Adam Bruno David Felix Jonas Leon Martin Oscar",
    ("cyrillic", "woman"): "Анна Вера Дарья Елена Ирина Мария Ольга Софья",
    ("cyrillic", "man"): "Антон Борис Виктор Денис Егор Иван Олег Павел",
}
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na",
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на",
}


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def kind_of(entity: str) -> str:
    cases = " ".join(f"WHEN {entity} RLIKE {_sql('^(?:' + p + ')$')} THEN '{k}'" for k, p in PATTERNS.items())
    return f"CASE {cases} END"


def _stream(kind: str) -> str:
    """128 hexadecimal digits that depend on the secret key, the entity and the attempt."""
    return f"sha2(concat_ws('|', secret, {kind}, attempt), 512)"


def _like(value: str, kind: str = "kind, canonical") -> str:
    """Other characters of the same classes; marks stay."""
    x = f"substr({_stream(kind)}, i % 128 + 1, 1)"
    digit = f"translate({x}, 'abcdef', '258147')"
    letter = f"translate({x}, '0123456789abcdef', 'bcdfghjklmnpqrst')"
    hexadecimal = f"if({value} RLIKE '^[0-9a-f]+$', {x}, {letter})"
    return (
        f"array_join(transform(split({value}, ''), (c, i) -> CASE WHEN c RLIKE '[0-9]' THEN {digit} "
        f"WHEN c RLIKE '\\\\p{{Lu}}' THEN upper({letter}) WHEN c RLIKE '\\\\p{{L}}' THEN {hexadecimal} "
        "ELSE c END), '')"
    )


def _check_sum(digits: str) -> str:
    """The sum whose last digit tells a valid card number."""
    doubled = f"int(substr({digits}, k, 1)) * (1 + k % 2)"
    return f"aggregate(sequence(1, 16), 0, (total, k) -> total + {doubled} - if({doubled} > 9, 9, 0))"


def _pick(options: str, at: str) -> str:
    words = options.split(" ")
    return f"array({', '.join(map(_sql, words))})[int(conv(substr(h, {at}, 2), 16, 10)) % {len(words)}]"


def _by_script(latin: str, cyrillic: str) -> str:
    return f"if(canonical RLIKE '\\\\p{{IsCyrillic}}$', {cyrillic}, {latin})"


def _family() -> str:
    """A made-up family name; each further attempt adds a syllable."""
    drawn = _by_script(*(_pick(SYLLABLES[s], "k * 2 + 1") for s in ("latin", "cyrillic")))
    parts = f"transform(sequence(0, 4 + least(attempt, 50)), k -> {drawn})"
    return f"transform(array({_stream('kind, canonical')}), h -> initcap(array_join({parts}, '')))[0]"


def _name() -> str:
    """The title, given names by gender and script if there are several words, and the family's surrogate.

    Each further attempt adds a given name.
    """
    drawn = _by_script(*(
        f"if(canonical RLIKE {_sql(WOMAN)}, {_pick(GIVEN[s, 'woman'], 'k * 2 + 1')}, {_pick(GIVEN[s, 'man'], 'k * 2 + 1')})"
        for s in ("latin", "cyrillic")
    ))
    parts = f"transform(sequence(0, least(attempt, 50)), k -> {drawn})"
    given = f"transform(array({_stream('kind, canonical')}), h -> array_join({parts}, ' '))[0]"
    title = f"regexp_extract(canonical, {_sql('^' + TITLED)}, 0)"
    several = f"substr(canonical, length({title}) + 1) LIKE '% %'"
    return f"concat({title}, if({several}, concat({given}, ' '), ''), family)"


def surrogate() -> Column:
    """The surrogate of ``kind, canonical, family`` at an ``attempt`` with a ``secret``."""
    octets = ", ".join(f"int(conv(substr({_stream('kind, canonical')}, {k}, 4), 16, 10)) % 254 + 1" for k in (1, 5, 9, 13))
    local, domain = "substring_index(canonical, '@', 1)", "substring_index(canonical, '@', -1)"
    card = f"concat(substr(canonical, 1, 1), substr({_like('canonical')}, 2, 14), '0')"
    last = f"pmod({_check_sum('canonical')} - {_check_sum('c')}, 10)"
    return F.expr(
        f"CASE kind WHEN 'address' THEN concat_ws('.', {octets}) "
        f"WHEN 'mail' THEN concat({_like(local)}, '@', {domain}) "
        f"WHEN 'card' THEN transform(array({card}), c -> concat(substr(c, 1, 15), {last}))[0] "
        f"WHEN 'phone' THEN concat(substr(canonical, 1, 2), substr({_like('canonical')}, 3)) "
        f"WHEN 'name' THEN {_name()} WHEN 'family' THEN {_family()} ELSE {_like('canonical')} END"
    )


def _assign(entities: DataFrame, secret: str) -> DataFrame:
    """One distinct surrogate for every distinct ``kind, canonical``; names come with their ``family``'s."""
    table = entities.withColumn("attempt", F.lit(0))
    while True:
        named = table.withColumn("secret", F.lit(secret)).withColumn("surrogate", surrogate())
        table = stage(named.drop("secret"), "surrogates")
        owners = table.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"), F.count("*").alias("n"))
        taken = table.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("taken"))
        clash = owners.join(taken, ["kind", "surrogate"], "left").filter("n > 1 or taken")
        again = table.join(clash, ["kind", "surrogate"]).filter("taken or canonical <> owner")
        again = stage(again.select("kind", "canonical"), "collisions")
        if again.isEmpty():
            return table.select("kind", "canonical", "surrogate")
        bump = again.withColumn("again", F.lit(1))
        table = table.join(bump, ["kind", "canonical"], "left").select(
            "kind", "canonical", "family", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``kind, canonical, surrogate`` for distinct entities: families first, then the names that hold them."""
    family = F.when(F.col("kind") == "name", F.element_at(F.split("canonical", " "), -1))
    entities = entities.select("kind", "canonical", family.alias("original"))
    families = entities.filter("kind = 'name'").select(F.lit("family"), "original").distinct()
    others = entities.filter("kind <> 'name'").select("kind", "canonical")
    table = _assign(others.union(families).withColumn("family", F.lit(None).cast("string")), secret)
    drawn = table.filter("kind = 'family'").select(F.col("canonical").alias("original"), F.col("surrogate").alias("family"))
    names = entities.filter("kind = 'name'").join(drawn, "original").select("kind", "canonical", "family")
    return table.filter("kind <> 'family'").union(_assign(names, secret))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """The rows with personal data in ``text`` replaced; all other columns stay.

    Null, empty and clean texts stay as they are, and so do the domains of
    mail addresses. The same secret gives the same surrogates, unless new
    entities collide with known ones.
    """
    # A text's checksum, if it may hold an entity at all.
    key = F.when(F.col("text").rlike(HINT), F.md5(F.col("text").cast("binary")))
    found = docs.select("text").filter(key.isNotNull()).select(key.alias("key"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    found = stage(found.filter(F.size("found") > 0).dropDuplicates(["key"]), "entities")
    seen = found.select("key", F.posexplode("found").alias("at", "entity")).withColumn("kind", F.expr(kind_of("entity")))
    digits = F.regexp_replace("entity", r"\D", "")
    canonical = F.when(F.col("kind").isin("card", "phone"), digits).otherwise(F.col("entity"))
    seen = seen.withColumn("canonical", canonical)
    table = assign_surrogates(seen.select("kind", "canonical").distinct(), secret)
    # Digits go back into the places where this text has its digits.
    filled = (
        "aggregate(split(entity, ''), struct('' AS done, 1 AS k), (acc, c) -> if(c RLIKE '[0-9]', "
        "struct(concat(acc.done, substr(surrogate, acc.k, 1)) AS done, acc.k + 1 AS k), "
        "struct(concat(acc.done, c) AS done, acc.k AS k))).done"
    )
    written = F.when(F.col("kind").isin("card", "phone"), F.expr(filled)).otherwise(F.col("surrogate"))
    ready = (
        seen.join(table.hint("merge"), ["kind", "canonical"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("at", written.alias("s")))).alias("new entities"))
        .withColumnRenamed("key", "text key")
    )
    keyed = docs.withColumn("text key", key)
    joined = left_join_nullable(keyed, ready.hint("merge"), "text key")
    between = F.split("text", ANY, -1)
    pieces = F.zip_with(between, F.col("new entities")["s"], lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(F.col("new entities").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
