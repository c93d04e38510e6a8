"""Personal data replaced by keyed surrogates of the same kind and form.

The same person, number or address gets the same surrogate wherever it occurs,
however it is written, and different ones never share one. Names are replaced
word by word, so that "Mr. Smith" and "John Smith" keep a family name in
common. Surrogates follow from a secret key, so they agree between runs and
can't be undone without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.columns import unused_name
from armature.llm.store import stored

# Forms of address, by the gender they tell.
MALE = "Mr|Sir|Herr|Herrn|Señor|Sr|Monsieur|Господин|Κύριος"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Madame|Mme|Госпожа|Κυρία"
# Common given names, which tell a person without a form of address.
KNOWN_MALE = ("James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Peter|Paul|George|Henry|Hans|Klaus|Jürgen|Wolfgang"
              "|Stefan|Andreas|Jean|Pierre|Jacques|Michel|François|José|Juan|Carlos|Luis|Miguel|Javier|Александр|Сергей|Дмитрий|Алексей")
KNOWN_FEMALE = ("Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Emma|Anna|Alice|Ursula|Monika|Petra|Sabine|Claudia"
                "|Marie|Jeanne|Françoise|Isabelle|Nathalie|María|Carmen|Ana|Isabel|Laura|Lucía|Елена|Татьяна|Наталья|Мария")
# Given names of the surrogates, by script and gender.
GIVEN = {
    ("latin", "m"): ["Adrian", "Bruno", "Daniel", "Erik", "Felix", "Hugo", "Lucas", "Martin", "Oscar", "Victor"],
    ("latin", "f"): ["Alma", "Clara", "Diana", "Elena", "Flora", "Ingrid", "Julia", "Marta", "Nora", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Иван", "Олег", "Павел"],
    ("cyrillic", "f"): ["Анна", "Вера", "Ирина", "Нина", "Ольга"],
    ("greek", "m"): ["Ανδρέας", "Γιώργος", "Νίκος", "Πέτρος", "Σπύρος"],
    ("greek", "f"): ["Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
}
# Syllables of the surrogates' family names.
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split(),
    "greek": "βα βε βο δα δε δο κα κε κο λα λε λο μα με μο να νε νο ρα ρε ρο σα σε σο τα τε το".split(),
}
KINDS = {
    "email": r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,5}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "secret": r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": (r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}"
              r"|0\d{2,4}[ /-]\d{5,8}|0\d(?:[ .]\d{2}){4})(?!\d)"),
    "card": r"\d(?:[ -]?\d){12,18}(?![ -]?\d)",
}
START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
ENTITY = START + "(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"
# A word of a name, such as Smith, O'Brien or Anna-Maria.
NAME = r"\p{Lu}(?:\p{L}++|['’]\p{Lu}\p{L}++)(?:[-'’]\p{Lu}\p{L}++)*+"
INITIALS = r"(?:\p{Lu}\. ?)*"
TITLE = rf"(?:{MALE}|{FEMALE})\.? (?:Dr\.? )?"
# Offices after a form of address are no names.
PERSON = (rf"{START}(?=\p{{Lu}})(?:{TITLE}{INITIALS}(?!(?:President|Chairman|Speaker|Minister){END}){NAME}(?: {INITIALS}{NAME})?"
          rf"|(?:{KNOWN_MALE}|{KNOWN_FEMALE}) {INITIALS}{NAME})")


def kind_of(found: Column) -> Column:
    """Kind of a detected number or address: the first whose pattern it fits as a whole."""
    out = F
    for kind, pattern in KINDS.items():
        out = out.when(found.rlike(f"^(?:{pattern})$"), kind)
    return out


def name_words(text: Column) -> Column:
    """Words of the names of persons in a text, as an array of ``word`` (lower case), ``place``, ``kind`` and ``written``.

    Persons are told by a form of address or a common given name. The kind is
    ``family``, or ``male`` or ``female`` for a given name. The least entry of a
    word says what it is, if the text uses it as both.
    """
    def words(person: Column) -> Column:
        found = F.regexp_extract_all(F.regexp_replace(person, f"^{TITLE}", ""), F.lit(NAME), F.lit(0))
        gender = F.when(person.rlike(f"^(?:{FEMALE}|{KNOWN_FEMALE}){END}"), "female").otherwise("male")
        last = F.size(found) - 1
        return F.transform(found, lambda w, i: F.struct(
            F.lower(w).alias("word"), F.when(last == 0, 2).when(i == last, 0).otherwise(1).alias("place"),
            F.when(i == last, "family").otherwise(gender).alias("kind"), w.alias("written")))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), words))))


def _pattern(names: Column) -> Column:
    """What to replace in a text: numbers and addresses, and every word of its persons' names, also where it stands alone."""
    ways = F.flatten(F.transform(names["written"], lambda w: F.array(w, F.upper(w), F.initcap(w))))
    # In descending order longer names come before those they begin with.
    words = F.array_join(F.sort_array(F.array_distinct(ways), asc=False), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(f"{ENTITY}|{START}(?:"), words, F.lit(f"){END}"))).otherwise(ENTITY)


def _number(seed: Column, at: Column | int, size: int) -> Column:
    """A number below ``size`` from two of the 128 hex digits of ``seed``."""
    start = (F.lit(at) * 2 % 128 + 1).cast("int")
    return F.conv(seed.substr(start, F.lit(2)), 16, 10).cast("int") % size


def _pick(values: list[str], n: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), n + 1)


def _remainder(digits: Column) -> Column:
    """What a bank account number, letters as numbers from 10, leaves when divided by 97."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[a-z]"), rest * 100 + F.ascii(c) - 87).otherwise(rest * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97
    return F.aggregate(F.regexp_extract_all(digits, F.lit("."), F.lit(0)), F.lit(0), add)


def _card_digit(digits: Column) -> Column:
    """The check digit of a card number that starts with ``digits``."""
    size = F.length(digits)
    each = F.transform(F.regexp_extract_all(digits, F.lit("."), F.lit(0)), lambda c, i: F.when(
        (size - i) % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return ((10 - F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _name(kind: Column, name: Column, seed: Column, attempt: int) -> Column:
    """A word for a name in the same script. The more are taken, the longer it gets, so there is always a free one."""
    out = F
    for script, mark in (("cyrillic", r"\p{IsCyrillic}"), ("greek", r"\p{IsGreek}"), ("latin", "")):
        made = F.initcap(F.concat(*[_pick(SYLLABLES[script], _number(seed, i, len(SYLLABLES[script]))) for i in range(1, 5 + attempt // 2)]))
        # Endings that tell the gender of a given name, and of a Russian family name.
        male, female = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("ς", "να")}[script]
        family = F.concat(made, F.when(name.endswith("а"), "ва").otherwise("в")) if script == "cyrillic" else made
        given = [_pick(GIVEN[script, g], _number(seed, 0, len(GIVEN[script, g]))) if attempt == 0 else F.concat(made, F.lit(end))
                 for g, end in (("m", male), ("f", female))]
        out = out.when(name.rlike(mark), F.when(kind == "family", family).when(kind == "male", given[0]).otherwise(given[1]))
    return out


def _with_surrogate(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """``kind``, ``name`` and a ``surrogate`` of the plain form ``name``: digit for digit and letter for letter.

    Phone and card numbers keep their first digit and account numbers their
    country; cards and accounts get valid check digits.
    """
    kind, name, seed, letters = map(F.col, ("kind", "name", "seed", "letters"))
    drawn = F.transform(F.split(name, ""), lambda c, i: F.when(c.rlike("[0-9]"), _number(seed, i, 10).cast("string"))
                        .when(c.rlike("[a-z]"), F.chr(_number(seed, i, 26) + 97)).otherwise(c))
    # Each step is a column of its own, so that it is worked out once for a row.
    steps = (entities.withColumn("seed", F.sha2(F.concat_ws("\x00", F.lit(key), kind, name, F.lit(str(attempt))), 512))
             .withColumn("letters", F.array_join(drawn, ""))
             .withColumn("payload", F.when(kind == "card", F.concat(name.substr(1, 1), letters.substr(F.lit(2), F.length(name) - 2)))
                         .when(kind == "iban", letters.substr(F.lit(5), F.length(name)))))
    ip = F.concat_ws(".", *[(_number(seed, i, 254) + 1).cast("string") for i in range(4)])
    # The last label of a mail address stays, so that it remains an address.
    email = F.concat(F.regexp_extract(letters, r"^(.*\.)", 1), F.regexp_extract(name, r"([^.]*)$", 1))
    country, payload = name.substr(1, 2), F.col("payload")
    check = F.lpad((98 - _remainder(F.concat(payload, country, F.lit("00")))).cast("string"), 2, "0")
    surrogate = (F.when(kind == "ip", ip).when(kind.isin("family", "male", "female"), _name(kind, name, seed, attempt)).when(kind == "email", email)
                 .when(kind == "secret", seed.substr(F.lit(1), F.length(name)))
                 .when(kind == "phone", F.concat(name.substr(1, 1), letters.substr(F.lit(2), F.length(name))))
                 .when(kind == "card", F.concat(payload, _card_digit(payload))).otherwise(F.concat(country, check, payload)))
    return steps.select("kind", "name", surrogate.alias("surrogate"))


def plain_form(kind: Column, found: Column) -> Column:
    """What identifies an entity, however it is written: numbers without separators, the rest in lower case."""
    return F.when(kind.isin("phone", "card", "iban"), F.lower(F.regexp_replace(found, "[^A-Za-z0-9]", ""))).otherwise(F.lower(found))


def _written_like(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the separators and the case of ``found``."""
    chars = F.split(found, "")
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("out"))
    numbers = kind.isin("phone", "card", "iban")

    def add(got: Column, c: Column) -> Column:
        new = surrogate.substr(got["used"] + 1, F.lit(1))
        new = F.when(c.rlike("[A-Z]"), F.upper(new)).otherwise(new)
        keep = numbers & ~c.rlike("[A-Za-z0-9]")
        return F.struct((got["used"] + F.when(keep, 0).otherwise(1)).alias("used"), F.concat(got["out"], F.when(keep, c).otherwise(new)).alias("out"))

    name = F.when(found == F.upper(found), F.upper(surrogate)).otherwise(surrogate)
    return (F.when(kind.isin("family", "male", "female"), name).when(kind == "ip", surrogate)
            .otherwise(F.aggregate(chars, start, add)["out"]))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``name`` and ``surrogate`` of the distinct entities of ``entities`` (``kind``, ``name``).

    A surrogate that another entity has, or that is itself an entity of the
    corpus, is drawn again; of entities that collide the smallest keeps it.
    """
    names = stored(entities.distinct(), "entities")
    open_, done, attempt = names, None, 0
    while True:
        drawn = _with_surrogate(open_, key, attempt).withColumn("new", F.lit(True))
        both = drawn if done is None else drawn.unionByName(done.withColumn("new", F.lit(False)))
        holders = both.groupBy("kind", "surrogate").agg(F.min(F.struct("new", "name")).alias("holder"))
        real = names.select("kind", F.col("name").alias("surrogate"), F.lit(True).alias("real"))
        settled = stored(both.join(holders, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                         .withColumn("good", ~F.col("new") | ((F.col("name") == F.col("holder.name")) & F.col("real").isNull()))
                         .select("kind", "name", "surrogate", "good"), "surrogates")
        done = settled.where("good").drop("good")
        open_ = settled.where("not good").select("kind", "name")
        attempt += 1
        if open_.isEmpty():
            return done


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every detected entity of ``text`` replaced, and ``replaced``, how many there were.

    Detected are mail and IP addresses, phone, card and bank account numbers,
    hexadecimal secrets, and persons after a form of address or with a common
    given name. Each word of a person's name is replaced wherever the text has it
    with a capital, and counts by itself; its surrogate matches gender and
    script. Forms of address and initials stay, as does everything else in a text.
    Missing texts stay missing, and repeated rows are treated alike. A column
    called ``replaced`` is replaced. The key must not be empty.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    row = unused_name(documents, "row")
    marked = documents.withColumn(row, F.xxhash64("text"))
    found = (marked.where(F.col("text").rlike(f"{ENTITY}|{PERSON}")).select(F.col(row).alias("row"), "text", name_words(F.col("text")).alias("names"))
             .withColumn("pattern", _pattern(F.col("names")))
             .select("row", "names", "pattern", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("found"))
             .dropDuplicates(["row"]).select("row", "names", "pattern", F.posexplode("found").alias("at", "found")))
    of_name = F.get(F.filter("names", lambda n: n["word"] == F.lower("found")), 0)["kind"]
    found = found.withColumn("kind", F.coalesce(kind_of(F.col("found")), of_name, F.lit("secret")))
    found = stored(found.withColumn("name", plain_form(F.col("kind"), F.col("found"))).drop("names"), "found")
    table = surrogate_table(found.select("kind", "name"), key)
    new = (found.join(table, ["kind", "name"])
           .withColumn("new", _written_like(F.col("found"), F.col("kind"), F.col("surrogate")))
           .groupBy(F.col("row").alias(row)).agg(F.struct(F.max("pattern").alias("pattern"), F.array_sort(F.collect_list(F.struct("at", "new"))).alias("words")).alias(f"{row}_new")))
    words = F.col(f"{row}_new")["words"]
    between = F.split("text", F.col(f"{row}_new")["pattern"], -1)
    text = F.array_join(F.transform(between, lambda x, i: F.concat(x, F.coalesce(F.get(words["new"], i), F.lit("")))), "")
    return (marked.join(new, row, "left").withColumn("text", F.when(words.isNull(), F.col("text")).otherwise(text))
            .withColumn("replaced", F.coalesce(F.size(words), F.lit(0)))
            .select(*[c for c in documents.columns if c != "replaced"], "replaced"))
