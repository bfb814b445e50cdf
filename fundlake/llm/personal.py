"""Personal data replaced by surrogates of the same type and format.

E-mail addresses, telephone, card, account and national identity numbers, IPv4
addresses and names are found by patterns. A name follows a title or begins with a
common first name; its words are then found in the rest of the text too. Each is replaced by a value made from it with a secret
key: its characters go through four rounds in which one half of them shifts the
other. Digits become digits, vowels vowels and consonants consonants of the same
script and case, the separators stay, and so do the title and the last letter of each
name, which carry its gender. First and last names are replaced one by one, so that a
person named in full here and by the last name there stays the same person. As every round can be undone, two different values
never get the same surrogate, and one value gets the same surrogate in every
document; ``clashes`` checks both over a whole table. Nothing is shuffled."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)++"
ADDRESS = rf"(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?[0-9])"
_GAP = "[ ./()-]{0,2}"
PHONE = "(?<![0-9.,+])(?:" + "|".join((
    # With a country code: North America, France, Spain, others.
    *(rf"(?:\+|00){code}(?:{_GAP}[0-9]){{{size}}}(?![0-9])" for code, size in (("1", "10"), ("33", "9"), ("34", "9"), ("[2-9]", "7,13"))),
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    # France by pairs, Germany and Britain after an area code, Spain.
    r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}|[0-9]{8})(?![0-9])",
    r"(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))[0-9]{3,8}(?:[ -][0-9]{2,4}){0,2}(?![0-9])",
    r"[6-9][0-9]{2}(?: [0-9]{3} [0-9]{3}|(?: [0-9]{2}){3})(?![ .,]?[0-9])|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2}(?![ .,]?[0-9])",
)) + ")"
#: United States, Spain (citizens and residents), Britain, Germany (pension and tax). French ones look like cards.
IDENTITY = "(?<![0-9A-Za-z.,-])(?:" + "|".join((
    "[0-9]{3}-[0-9]{2}-[0-9]{4}", "[0-9]{8}-?[A-Z]", "[XYZ]-?[0-9]{7}-?[A-Z]", "[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D]",
    "[0-9]{2} ?[0-9]{6} ?[A-Z] ?[0-9]{3}", "[1-9][0-9](?: [0-9]{3}){3}",
)) + ")(?![0-9A-Za-z]|[.,-][0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
TITLE = (
    r"(?<![\p{L}\p{M}])(?:(?:Mrs|Mr|Ms|Mx|Miss|Mister|Sir|Dame|Rev|Dr|Prof|Professor|Doctor|Doctora|Docteur|Professeur|Profesora|Profesor"
    r"|Herrn|Herr|Hr|Frau|Fräulein|Doktor|Mme|Mlle|Monsieur|Madame|Mademoiselle|Maître|Señora|Señorita|Señor|Srta|Sra|Sr|Don|Doña"
    r"|Господин|Госпожа)\.? |(?:M|Fr|Dra|D|Dña)\. )+"
)
#: First names that are hardly ever anything else at the start of two capitalised words.
FIRST_NAMES = """
Alice Amanda Amy Andrew Anthony Ashley Barbara Benjamin Betty Brian Carol Charles Christopher Daniel David Deborah Donald Donna
Dorothy Edward Elizabeth Emily Emma Eric George Helen Henry Jack Jacob James Jason Jeffrey Jennifer Jessica John Jonathan Joseph
Joshua Karen Kenneth Kevin Kimberly Larry Laura Linda Lisa Margaret Mary Matthew Megan Melissa Michael Michelle Nancy Nicholas
Nicole Olivia Pamela Patricia Patrick Paul Peter Rachel Rebecca Richard Robert Ronald Ruth Ryan Samantha Samuel Sandra Sarah
Scott Sharon Sophia Stephanie Stephen Steven Susan Thomas Timothy Tom William
Andrea Andreas Angelika Anja Anke Anna Anne Bernd Birgit Brigitte Christian Christina Claudia Dieter Dirk Elke Erika Felix Florian
Franz Friedrich Fritz Gabriele Gisela Günter Günther Hans Heike Heinrich Heinz Helga Helmut Holger Ingrid Jan Jens Johann Johannes Jonas
Jörg Julia Jürgen Karin Karl Katharina Katrin Klaus Kurt Lars Leon Lukas Manfred Maria Markus Martin Martina Matthias Max Monika
Nina Otto Petra Rainer Ralf Renate Sabine Sebastian Silke Stefan Stefanie Susanne Sven Thorsten Tobias Torsten Ulrich Ulrike Ursula
Ute Uwe Walter Werner Wilhelm Wolfgang
Adrien Alain Amélie Antoine Aurélie Bernard Camille Caroline Catherine Cécile Céline Chantal Charlotte Chloé Christine Christophe
Claire Claude Denis Didier Élodie Émilie Éric Étienne Fabien François Françoise Frédéric Gérard Guillaume Guy Hélène Henri Hugo
Isabelle Jacqueline Jacques Jean Jeanne Jérôme Julie Julien Laurent Léa Louis Louise Luc Lucas Madeleine Manon Marc Marcel Marie
Marion Mathieu Maxime Michel Monique Nathalie Nicolas Olivier Pascal Patrice Philippe Pierre René Sébastien Sophie Stéphane
Sylvie Thérèse Thierry Valérie Véronique Vincent Virginie Xavier Yves
Alberto Alejandro Alfonso Álvaro Ana Andrés Ángel Antonia Antonio Beatriz Carlos Carmen Cristina Diego Eduardo Elena Enrique
Esteban Eva Fernando Francisco Gabriel Gonzalo Guillermo Ignacio Inés Isabel Javier Jesús Joaquín Jorge José Josefa Juan Juana Lucía
Luis Manuel Marcos Margarita María Mariana Mario Marta Mateo Mercedes Miguel Montserrat Nuria Óscar Pablo Paula Pedro Pilar
Rafael Ramón Raquel Raúl Ricardo Roberto Rocío Rodrigo Rosa Rubén Salvador Santiago Sergio Sofía Susana Teresa Tomás Vicente
""".split()
_WORD = r"(?:[ODL]['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*+"
_INITIALS = r"(?:(?:\p{Lu}\.[ -]?)*\p{Lu}\. ?)"
_PARTICLES = "von|vom|zu|zum|zur|van|der|den|de|del|la|las|los|du|des|le|di|da|y|e"
_LINKS = f"(?:(?:{_PARTICLES}) ){{0,3}}"
#: Parts of names that are common words, also where a sentence begins with them.
_PARTICLE = f"^(?i:{_PARTICLES})$"
NAME = rf"{TITLE}{_INITIALS}?{_LINKS}{_WORD}(?: {_INITIALS}?{_LINKS}{_WORD}){{0,2}}"


def _first_names() -> str:
    """One pattern for the list, by first letters, so that most places are left at once."""
    tails: dict[str, list[str]] = {}
    for name in sorted(set(FIRST_NAMES), reverse=True):
        tails.setdefault(name[0], []).append(name[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"


PERSON = (
    rf"(?<![\p{{L}}\p{{M}}])(?=\p{{Lu}}){_first_names()}(?:-{_first_names()})?"
    rf" (?:{_first_names()} )?{_INITIALS}?{_LINKS}{_WORD}"
)
ANY = "|".join((EMAIL, ADDRESS, IDENTITY, PHONE, CARD, ACCOUNT, NAME, PERSON))
#: What a country code takes of a telephone number; it stays.
COUNTRY = r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?=.{7})"

#: Characters that take each other's place; ``_alphabets`` has those of other letters.
GROUPS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáãåéèêëíìîïóòôöõúùûü", "çñß", "ÀÂÄÁÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ", "ÇÑ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
ROUNDS = 4


def _alphabets() -> str:
    """Groups of all other letters and digits by script, kind and code page, with a space between.

    Left out are runs of 64 letters that share all but the last byte, as in Chinese and
    Korean: they are a group by that byte."""
    listed, groups = set("".join(GROUPS)), {}
    for start in range(0x80, 0x33480, 64):
        kinds = [unicodedata.category(chr(code)) for code in range(start, start + 64)]
        if set(kinds) == {"Lo"}:
            continue
        for code, kind in enumerate(kinds, start):
            if kind[0] in "LN" and chr(code) not in listed:
                groups.setdefault((unicodedata.name(chr(code), "").split(" ")[0], kind, code >> 8), []).append(chr(code))
    # A letter alone in its group joins others of its kind.
    merged: dict[object, list[str]] = {}
    for key, chars in groups.items():
        merged.setdefault(key if len(chars) > 1 else key[1].replace("Nl", "No"), []).extend(chars)
    return " ".join(map("".join, merged.values()))


ALPHABETS = _alphabets()


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _moved_letter(char: Column, by: Column) -> Column:
    """A letter that GROUPS lack, moved within its alphabet or by its last byte."""
    group = F.call_function(
        "regexp_extract", F.lit(ALPHABETS), F.concat(F.lit("(?<![^ ])(?=[^ ]*"), char, F.lit(")[^ ]+")), F.lit(0)
    )
    code = F.hex(char)
    last = F.conv(F.substring(code, -2, 2), 16, 10).cast("int")
    near = F.decode(F.unhex(F.concat(F.substring(code, F.lit(1), F.length(code) - 2), F.hex((last + by) % 64 + 128))), "UTF-8")
    return _with(group, lambda letters: F.when(letters == "", near).otherwise(
        F.substring(letters, (F.instr(letters, char) - 1 + by) % F.length(letters) + 1, F.lit(1))))


def _shifted(half: Column, digest: Column) -> Column:
    """Each character moved within its group by a byte of the digest."""

    def move(char: Column, place: Column) -> Column:
        by = F.conv(F.substring(digest, (place * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
        moved = F.when(char.rlike(r"[\p{L}\p{N}&&[^\x00-\x7f]]"), _moved_letter(char, by)).otherwise(char)
        for group in GROUPS:
            at = F.instr(F.lit(group), char)
            moved = F.when(at > 0, F.substring(F.lit(group), (at - 1 + by) % len(group) + 1, F.lit(1))).otherwise(moved)
        return moved

    # An empty text splits into one empty part, which is in every group.
    return F.when(half == "", half).otherwise(F.array_join(F.transform(F.split(half, ""), move), ""))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def scrambled(value: Column, key: str, kind: str) -> Column:
    """A value of the same format; different ones for different values."""
    size = F.length(value)
    pair = F.struct(
        F.substring(value, F.lit(1), F.floor(size / 2).cast("int")).alias("a"),
        F.substring(value, (F.floor(size / 2) + 1).cast("int"), size).alias("b"),
    )

    def round_(state: Column, number: Column) -> Column:
        return F.struct(
            state["b"].alias("a"),
            _shifted(state["a"], _digest(key, F.lit(kind), number.cast("string"), state["b"])).alias("b"),
        )

    rounds = F.array(*map(F.lit, range(ROUNDS)))
    return F.aggregate(rounds, pair, round_, lambda state: F.concat(state["a"], state["b"]))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address as two halves of 16 bits that shift each other."""
    part = lambda k: F.split_part(value, F.lit("."), F.lit(k)).cast("long")
    pair = F.struct((part(1) * 256 + part(2)).alias("a"), (part(3) * 256 + part(4)).alias("b"))

    def round_(state: Column, number: Column) -> Column:
        digest = _digest(key, F.lit("address"), number.cast("string"), state["b"].cast("string"))
        by = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), ((state["a"] + by) % 65536).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), pair, round_, lambda s: F.concat_ws(
        ".", F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256))


def _checksum(digits: Column) -> Column:
    """Luhn sum of a string of digits whose last one is not doubled, modulo 10."""
    size = F.length(digits)

    def one(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * F.when((size - place) % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(digits, ""), one), F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, key: str) -> Column:
    """A card number that passes the check digit's test exactly if the old one does."""
    front = lambda text: F.substring(text, F.lit(1), F.length(text) - 1)
    last = F.substring(value, -1, 1).cast("int")
    plain = lambda text: F.translate(text, " -", "") if isinstance(text, Column) else text
    # The sum with a zero in the last place says which check digit would be right.
    total = lambda text: _checksum(F.concat(plain(text), F.lit("0")))
    return _with(scrambled(front(value), key, "card"), lambda new: F.concat(
        new, ((last + total(front(value)) - total(new) + 10) % 10).cast("string")))


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one found value."""
    title = F.regexp_extract(value, "^" + TITLE, 0)
    names = F.split(F.substring(value, F.length(title) + 1, F.length(value)), " ")
    country = F.regexp_extract(value, COUNTRY, 0)
    mail = lambda side: F.split_part(value, F.lit("@"), F.lit(side))
    host = F.regexp_extract(mail(2), r"^(.*)(\.[^.]*)$", 1)
    return (
        F.when(value.contains("@"), F.concat(
            scrambled(mail(1), key, "mailbox"), F.lit("@"), scrambled(host, key, "host"),
            F.regexp_extract(mail(2), r"\.[^.]*$", 0)))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(~value.rlike("[0-9]"), F.concat(title, F.array_join(F.transform(names, lambda name: F.when(
            name.rlike(r"^\p{Lu}"), F.concat(
                scrambled(F.substring(name, F.lit(1), F.length(name) - 1), key, "name"), F.substring(name, -1, 1))
        ).otherwise(name)), " ")))
        .when(value.rlike(f"^{CARD}$"), _card(value, key))
        .otherwise(F.concat(country, scrambled(
            F.substring(value, F.length(country) + 1, F.length(value)), key, "number")))
    )


def patterns(text: Column) -> Column:
    """The pattern of all values of a text: ANY, and the words of its titled names wherever they stand."""
    titled = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    words = F.flatten(F.transform(titled, lambda name: F.regexp_extract_all(
        F.regexp_replace(name, "^" + TITLE, ""), F.lit(_WORD), F.lit(0))))
    known = F.array_join(F.reverse(F.array_sort(F.array_distinct(F.filter(words, lambda word: ~word.rlike(_PARTICLE))))), "|")
    own = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}])(?:"), known, F.lit(r")(?![\p{L}\p{M}])"))
    return F.when(text.rlike(TITLE) & (known != ""), own).otherwise(F.lit(ANY))


def found_values(text: Column, pattern: Column) -> Column:
    """All personal values of a text in order; texts without digit, @ or name are not searched."""
    return F.when(text.rlike(f"[0-9@]|{TITLE}|{PERSON}"), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """All rows and columns of ``documents`` with surrogates in ``text``.

    Null and empty texts stay as they are, and no column but ``text`` changes."""
    return _replaced(documents, key)[0].select(*documents.columns)


def _replaced(documents: DataFrame, key: str) -> tuple[DataFrame, str, str]:
    """The documents with new texts, and the names of two more columns: the
    values found and their surrogates."""
    # Longer than any name of the input, so neither can hide one of its columns.
    old, new, own = (name + "_" * max(map(len, documents.columns)) for name in ("found", "surrogates", "pattern"))
    text = F.col("text")
    pieces = F.split(text, F.col(own), -1)
    joined = F.concat(
        pieces[0], F.array_join(F.zip_with(F.col(new), F.slice(pieces, F.lit(2), F.size(pieces)), lambda a, b: F.concat(a, b)), "")
    )
    return (
        documents.withColumn(own, patterns(text)).withColumn(old, found_values(text, F.col(own)))
        .withColumn(new, F.transform(old, lambda value: surrogate(value, key)))
        .withColumn("text", F.when(F.size(old) > 0, joined).otherwise(text)).drop(own)
    ), old, new


def report(documents: DataFrame, key: str) -> DataFrame:
    """Rows (doc_id, n_found, text): how many values were replaced, and the new text."""
    replaced, old, _ = _replaced(documents.select("doc_id", "text"), key)
    return replaced.select("doc_id", F.size(old).cast("long").alias("n_found"), "text")


def clashes(documents: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one value, or values with more than one."""
    replaced, old, new = _replaced(documents.select("text"), key)
    pairs = replaced.select(F.explode(F.arrays_zip(old, new)).alias("pair")).select("pair.*").toDF("value", "surrogate").distinct()
    return pairs.groupBy("surrogate").count().filter("count > 1").select(F.col("surrogate").alias("text"), "count").union(
        pairs.groupBy("value").count().filter("count > 1")
    )
