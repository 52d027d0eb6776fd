"""Replacing personal data by surrogates of the same kind and form.

An entity's surrogate depends on the entity and a secret key alone, so every mention of it, in any
document and however it is written, gets the same one. A title with a surname means the first person
of that surname whom the document names in full. Digits stay digits and letters stay letters of the same case;
separators, country codes and top-level domains are kept, card numbers keep a valid check digit,
and names keep their title's gender and their script. Two entities that would share a surrogate,
or one that would get another's real value, are found by comparing all distinct entities and are
drawn anew.

People are found by a title or by a common given name before a surname; hashes named as a commit or
checksum and version numbers are no entities. Every text is searched once: what is found is saved
with the text between, and put together again with the surrogates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import free_name, saved

WOMAN = "(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа)"
MAN = "(?:Mr|Herr|Monsieur|Señor|Sr|Г-н|Господин)"
PERSON = "(?:Dr|Prof|Professor|Доктор|Профессор)"
# Common given names that are no usual words, by which people without a title are found.
WOMEN_NAMED = (
    "Alice|Amanda|Andrea|Angela|Anna|Anne|Barbara|Brigitte|Carmen|Carolina|Catherine|Charlotte|Christine|Claudia|Deborah|Elena|"
    "Elizabeth|Emily|Emma|Hannah|Helen|Isabel|Isabelle|Jennifer|Jessica|Julia|Julie|Karen|Katharina|Laura|Linda|Lisa|Lucia|Margaret|"
    "Maria|María|Marie|Martina|Mary|Michelle|Monika|Nancy|Nathalie|Olivia|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|Sophie|"
    "Stephanie|Susan|Susanne|Teresa|Ursula|Анна|Екатерина|Елена|Мария|Наталья|Ольга|Татьяна"
)
MEN_NAMED = (
    "Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Carlos|Charles|Christian|Christopher|Daniel|David|Edward|Fernando|François|"
    "Francisco|George|Hans|Henry|Jacques|James|Javier|Jean|John|Jonathan|Joseph|José|Juan|Jürgen|Kenneth|Kevin|Klaus|Lukas|Luis|"
    "Manuel|Matthew|Michael|Michel|Miguel|Nicolas|Olivier|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Ronald|"
    "Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang|Александр|Андрей|Владимир|Дмитрий|Иван|Сергей"
)
SURNAME = r"\p{Lu}(?:\p{L}{1,30}(?:['’-]\p{L}{1,30}){0,2}|['’]\p{L}{1,30})"
FORENAMES = rf"(?:\p{{Lu}}(?:\.|[\p{{L}}-]{{1,30}}) )"


def _person(title: str, named: str) -> str:
    """A title with a name, or a common given name with a surname."""
    return rf"(?=\p{{Lu}})(?:{title}\.? {FORENAMES}{{0,2}}{SURNAME}|(?:{PERSON}\.? )?(?:{named}) {FORENAMES}?{SURNAME})"


# Patterns by kind, in order of precedence. They start where a word may start and end where one ends.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,6}[A-Za-z]{2,24}",
    "secret": r"AKIA[A-Z0-9]{16}|(?=[A-Fa-f]{0,63}[0-9])(?=[0-9]{0,63}[A-Fa-f])(?<!(?i:commit|revision|checksum|hash|md5|sha1|sha256)[ :=]{1,3})[0-9A-Fa-f]{16,64}",
    "address": r"(?=[0-9])(?<!(?i:version|release|build)[ :=]{1,3})(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}"
    r"|\+(?=(?:[^0-9]{0,3}[0-9]){8})(?:[0-9]{8,15}|[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-][0-9]{1,8}(?![0-9])){1,5})",
    "card": r"(?:[0-9]{4}[ -]?){3}[0-9]{4}",
    "woman": _person(WOMAN, WOMEN_NAMED),
    "man": _person(MAN, MEN_NAMED),
    "person": rf"{PERSON}\.? {FORENAMES}{{0,2}}{SURNAME}",
}
PEOPLE = ("woman", "man", "person")
TITLE = rf"^((?:{WOMAN}|{MAN}|{PERSON})\.?) "
ANY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(PATTERNS.values()) + r")(?![\p{L}\p{N}_])"
# What every entity holds, by kind: a quick test that spares most texts the long search.
HINTS = (
    "@|AKIA|[0-9](?:[^0-9]{0,3}[0-9]){3}|[0-9A-Fa-f]{16}"
    f"|(?=[A-ZÀ-ÞА-Я])(?:{WOMAN}|{MAN}|{PERSON}|{WOMEN_NAMED}|{MEN_NAMED})[. ]"
)
# Private characters that mark what was found; a MARK of the text itself is followed by OWN.
MARK, OWN, FOUND = "\ue000", "\ue001", "\ue002"

# Given names by gender and script, and syllables that surnames are built from.
GIVEN = {
    ("woman", "latin"): ("Alma", "Clara", "Edith", "Greta", "Ines", "Laura", "Nora", "Vera"),
    ("man", "latin"): ("Adam", "Bruno", "Carl", "Emil", "Hugo", "Leon", "Oscar", "Victor"),
    ("person", "latin"): ("Alex", "Chris", "Kim", "Luca", "Nicola", "Robin", "Sam", "Sascha"),
    ("woman", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("man", "cyrillic"): ("Антон", "Борис", "Глеб", "Денис", "Игорь", "Максим", "Олег", "Павел"),
    ("person", "cyrillic"): ("Валя", "Женя", "Саша", "Шура"),
}
SYLLABLES = {
    "latin": ("bar", "del", "fen", "gar", "hol", "kel", "lin", "mar", "nor", "pel", "ros", "sel", "tan", "ver", "wal", "zan"),
    "cyrillic": ("бар", "вол", "гор", "дан", "зар", "кор", "лад", "мир", "нов", "пет", "рос", "сел", "тар", "фед", "хар", "юр"),
}
SURNAME_END = {("woman", "cyrillic"): "ова", ("man", "cyrillic"): "ов"}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def kind_of(entity: Column) -> Column:
    cases = [F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()]
    return F.coalesce(*cases)


def _country(phone: Column) -> Column:
    """The digits of the country code, empty without one. Codes have one to three digits by their first ones."""
    code = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
    return F.when(phone.startswith("+"), F.regexp_extract(_digits(phone), code, 1)).otherwise("")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def identity(text: Column, kind: Column) -> Column:
    """The kind and what all spellings of an entity share: no separators, case of addresses or title."""
    plain = (
        F.when(kind == "phone", F.concat(F.length(_country(text)).cast("string"), F.lit(":"), _digits(text)))
        .when(kind == "card", _digits(text))
        .when(kind.isin(*PEOPLE), F.regexp_replace(text, TITLE, ""))
        .otherwise(F.lower(text))
    )
    return F.concat(kind, F.lit(" "), plain)


def _distinctive(who: Column) -> Column:
    """The part of an identity that no other may share: of names the surname, as it may stand alone."""
    return F.regexp_replace(who, r"^(woman|man|person) (?:\S+ )+(?=\S+$)", "$1 ")


def searched(text: Column) -> Column:
    """The text cut at its entities: each second piece is one, the others may be empty. NULL stays NULL."""
    own = F.replace(text, F.lit(MARK), F.lit(MARK + OWN))
    marked = F.regexp_replace(own, ANY, f"{MARK}{FOUND}$0{MARK}{FOUND}")
    pieces = F.transform(F.split(marked, MARK + FOUND, -1), lambda piece: F.replace(piece, F.lit(MARK + OWN), F.lit(MARK)))
    return F.when(text.rlike(HINTS), pieces).when(text.isNotNull(), F.array(text))


def mentions(pieces: Column) -> Column:
    """Text, kind and identity (`who`) of every entity in a searched text, in order."""
    found = F.transform(F.filter(pieces, lambda _, i: i % 2 == 1), lambda m: F.struct(m.alias("text"), kind_of(m).alias("kind")))
    return F.transform(found, lambda m: F.struct(m["text"].alias("text"), m["kind"].alias("kind"), identity(m["text"], m["kind"]).alias("who")))


def with_full_names(found: Column) -> Column:
    """Mentions where a surname alone, or with a title that tells no gender, means the first person of that name."""
    surname = lambda who: F.substring_index(who, " ", -1)

    def resolved(known: Column) -> Column:
        def person(m: Column) -> Column:
            same = lambda who: (surname(who) == surname(m["who"])) & ((m["kind"] == "person") | who.startswith(m["kind"]))
            named = F.when(m["kind"].isin(*PEOPLE) & m["who"].rlike(r"^\S+ \S+$"), F.get(F.filter(known["full"], same), F.lit(0)))
            who = F.coalesce(named, m["who"])
            return F.struct(m["text"].alias("text"), F.substring_index(who, " ", 1).alias("kind"), who.alias("who"))

        return F.transform(known["found"], person)

    full = F.array_distinct(F.filter(F.transform(found, lambda m: m["who"]), lambda who: who.rlike(r"^(?:woman|man|person) \S+ \S")))
    return _bound(F.struct(found.alias("found"), full.alias("full")), resolved)


def _draw(digest: Column, position: Column | int, choices: int) -> Column:
    """A number below `choices` from two digits of a hexadecimal digest, by position."""
    at = (F.lit(position) if isinstance(position, int) else position) % 62
    return F.conv(F.substring(digest, at * 2 + 1, F.lit(4)), 16, 10).cast("int") % choices


def _same_form(text: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Replace every digit by a digit and every letter by a letter of the same case."""

    def swap(c: Column, i: Column) -> Column:
        letter = F.substring(F.lit(letters), _draw(digest, i, len(letters)) + 1, F.lit(1))
        digit = _draw(digest, i, 10).cast("string")
        return F.when(c.rlike("[0-9]"), digit).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _with_digits(text: Column, digits: Column) -> Column:
    """`text` with its digits replaced in order."""
    return F.array_join(F.transform(F.split(text, "[0-9]", -1), lambda gap, i: F.concat(gap, F.substring(digits, i + 1, F.lit(1)))), "")


def _card(text: Column, digest: Column) -> Column:
    """Digits of the same number whose last one is the check digit of the others."""
    body = _same_form(F.substring(text, F.lit(1), F.length(text) - 1), digest)
    digits = F.reverse(F.split(body, ""))
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _name(text: Column, digest: Column, gender: str, attempt: Column) -> Column:
    """Title kept, given names of the same gender and initials where there were some, and a new surname in the same script."""
    title = F.regexp_extract(text, TITLE, 1)
    parts = F.split(F.regexp_replace(text, TITLE, ""), " ")

    def person(script: str) -> Column:
        pick = lambda options, at: F.element_at(F.array(*[F.lit(x) for x in options]), _draw(digest, at, len(options)) + 1)
        given = lambda old, i: F.when(old.endswith("."), F.concat(F.substring(pick(GIVEN[gender, script], i * 20), 1, 1), F.lit("."))).otherwise(pick(GIVEN[gender, script], i * 20))
        # Each further attempt adds a syllable, so there is always room for another surname.
        syllables = F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: pick(SYLLABLES[script], i))
        surname = F.concat(F.initcap(F.array_join(syllables, "")), F.lit(SURNAME_END.get((gender, script), "")))
        forenames = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), given)
        return F.concat_ws(" ", F.when(title != "", title), forenames, surname)

    return F.when(text.rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin"))


def surrogate(mention: Column, key: str, attempt: Column) -> Column:
    """The replacement of a mention (text, kind, who) in its own form; `attempt` above 0 draws another one."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), mention["who"]), 512)
    text = mention["text"]
    known = F.struct(
        text.alias("text"), mention["kind"].alias("kind"), attempt.alias("attempt"), digest.alias("digest"),
        _country(text).alias("country"), _digits(text).alias("digits"),
    )
    return _bound(known, _drawn)


def _drawn(known: Column) -> Column:
    entity, kind, attempt, digest, country, digits = (known[c] for c in ("text", "kind", "attempt", "digest", "country", "digits"))
    domain = F.regexp_extract(entity, r"(\.[A-Za-z]+)$", 1)
    mailbox = F.substring(entity, F.lit(1), F.length(entity) - F.length(domain))
    # Short addresses have few others of their form, so later attempts are longer.
    longer = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), attempt)
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda c, i: (_draw(digest, i, 254) + 1).cast("string")), ".")
    forms = {
        "email": F.concat(longer, _same_form(mailbox, digest), domain),
        "secret": F.when(entity.startswith("AKIA"), F.concat(F.lit("AKIA"), _same_form(F.substring(entity, 5, 64), digest))).otherwise(_same_form(entity, digest, "abcdef")),
        "address": octets,
        "phone": _with_digits(entity, F.concat(country, _same_form(F.substring(digits, F.length(country) + 1, F.length(digits)), digest))),
        "card": _with_digits(entity, _card(digits, digest)),
        **{gender: _name(entity, digest, gender, attempt) for gender in PEOPLE},
    }
    return F.coalesce(*[F.when(kind == k, v) for k, v in forms.items()], entity)


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """(who, attempt) for the entities (text, kind, who) whose first surrogate is taken by another or is another's real value."""
    entities = saved(found.groupBy("kind", "who").agg(F.min("text").alias("text")), "entities")
    real = entities.select(_distinctive(F.col("who")).alias("drawn"), F.lit(True).alias("real")).distinct()
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    current = entities.withColumn("attempt", F.lit(0))
    while True:
        new = surrogate(F.struct("text", "kind", "who"), key, F.col("attempt"))
        # The file of entities is small for the work that drawing takes, so it is dealt out first.
        drawn = current.repartition(tasks, "who").withColumn("new", new)
        drawn = saved(drawn.withColumn("drawn", _distinctive(identity(F.col("new"), F.col("kind")))).drop("new"), "surrogates")
        order = Window.partitionBy("drawn").orderBy("attempt", "who")
        judged = drawn.withColumn("place", F.row_number().over(order)).join(real, "drawn", "left")
        again = (F.col("place") > 1) | F.col("real").isNotNull()
        judged = saved(judged.select("text", "kind", "who", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")), "surrogate-attempts")
        if judged.where("again").isEmpty():
            return judged.where("attempt > 0").select("who", "attempt")
        current = judged.drop("again")


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """Replace the entities in `text` and add `replaced`, how many mentions there were.

    NULL and empty texts stay as they are. Equal rows give equal results. A column named replaced
    is replaced; all others are kept, whatever their names.
    """
    base = documents.drop("replaced")
    others = [c for c in base.columns if c != "text"]
    row, pieces, found, attempts = (free_name(base, c) for c in ("_row", "_pieces", "_found", "_attempts"))
    rows = base.select(*[F.col(f"`{c}`") for c in others], searched(F.col("text")).alias(pieces))
    rows = rows.withColumn(found, F.when(F.size(pieces) > 1, with_full_names(mentions(F.col(pieces)))))
    # The row numbers are written with the rows, so they do not change when a task runs again.
    rows = saved(rows.withColumn(row, F.monotonically_increasing_id()), "searched-texts")
    each = rows.select(F.col(row).alias("row"), F.explode(found).alias("m")).select("row", "m.*")
    # Redrawn entities are rare; only the rows that mention one look up its attempt.
    tried = each.select("row", "who").distinct().join(redrawn(each, key), "who").groupBy("row")
    tried = saved(tried.agg(F.map_from_entries(F.collect_list(F.struct("who", "attempt"))).alias(attempts)), "surrogate-rows")
    rows = rows.join(tried.withColumnRenamed("row", row), row, "left")
    new = F.transform(found, lambda m: surrogate(m, key, F.coalesce(F.col(attempts)[m["who"]], F.lit(0))))
    gaps = F.filter(pieces, lambda _, i: i % 2 == 0)
    woven = F.array_join(F.flatten(F.zip_with(gaps, new, lambda gap, name: F.array(gap, F.coalesce(name, F.lit(""))))), "")
    text = F.when(F.size(pieces) > 1, woven).otherwise(F.get(pieces, F.lit(0)))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in base.columns]
    return rows.select(*columns, F.coalesce(F.size(found), F.lit(0)).alias("replaced"))
