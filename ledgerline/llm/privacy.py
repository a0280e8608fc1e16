"""Personal data: replace every detected entity by a made-up one of the same kind.

Detected are e-mail addresses, phone numbers, IPv4 addresses, payment card numbers,
secrets (keys, tokens, passwords) and names after a form of address or with a common given
name; other mentions of a name in the same text are replaced with it. A surrogate is drawn
from a keyed hash of the entity, so an entity has the same surrogate wherever it occurs,
and it keeps the entity's format: length, punctuation, letter case, script and, for
names, gender. All entities of the corpus are then checked together: where two would share
a surrogate, or one would equal a real entity, all but the first draw again."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import let, positions, read

# Forms of address that introduce a name, by the gender they tell.
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "господин"), "f": ("Mrs", "Ms", "Frau", "Madame", "Señora", "госпожа")}
# Common given names, by gender.
GIVEN = {"m": ("Alexander Andreas Antonio Carlos Daniel David Fernando François George Hans Ivan Jacques James Jean Johann John José Juan"
               " Jürgen Karl Luis Manuel Mark Martin Michael Miguel Nikolai Paul Pedro Peter Philippe Pierre Richard Robert Sergei Stefan"
               " Thomas Wolfgang Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей").split(),
         "f": ("Alice Ana Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth Emma Eva Françoise Gabriele Helen Isabel"
               " Jane Jennifer Julia Karin Laura Linda Lucía Maria María Marie Mary Monika Natalia Nathalie Olga Patricia Petra Sabine Sarah"
               " Sofia Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга Татьяна").split()}
# Letters that stand in for each other, by script: lower case, upper case.
ALPHABETS = {"Cyrillic": ("абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"), "Greek": ("αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
             "Hebrew": ("אבגדהוזחטיכלמנסעפצקרשת",) * 2, "Arabic": ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي",) * 2, "Han": ("一二三四五六七八九十大小中上下山水火木日月人口手",) * 2}
# Name syllables and endings by script; endings by script and gender.
SYLLABLES = {"latin": "ba be di do fa ga ka la le li lo ma mi mo na ne ni ra re ri ro sa se so ta te to va vi za",
             "cyrillic": "ба бе ди до га ка ла ле ли ло ма ми мо на не ни ра ре ри ро са се со та те то ва ви за"}
ENDINGS = {"latin": {"m": "n s r", "f": "na lia ra"}, "cyrillic": {"m": "н р й", "f": "на лия ра"}}

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# With a country code and any grouping, or as (415) 555-0100, 415-555-0100 or 415.555.0100.
PHONE = (r"(?:(?<![\w+])\+(?:\d{8,15}|\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})[ .-]?"
         r"(?:\d{2}(?:[ .-]\d{2}){3}|\d{3,4}[ .-]\d{2,4}(?:[ .-]\d{2,4})?|\d{5,8}))(?!\d)"
         r"|(?<![\w.+-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w-]))")
IP = r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}(?![\w]|\.\d)"
# 16 digits in fours, up to 19 where they start with 6; 15 and 14 digits as 4-6-5 and 4-6-4.
CARD = (r"(?<![\w-])(?:\d{4}(?:[ -]?\d{4}){3}|6\d{3}(?:[ -]?\d{4}){3}[ -]?\d{1,3}"
        r"|3[47]\d\d[ -]?\d{6}[ -]?\d{5}|3[0689]\d\d[ -]?\d{6}[ -]?\d{4})(?![\w-])")
# Labels of secrets up to the value. "Secret:" and "token:" also occur in prose, so there a
# value without quotes needs a digit.
SECRET_LABEL = (r"(?i:(?:pass(?:word|wd|phrase)|pwd|(?:api|access|secret|private|auth)[ _-]?(?:key|token))[\"']?\s{0,3}[:=]\s{0,3}"
                r"|(?:secret|token)[\"']?\s{0,3}(?:=\s{0,3}|:\s{0,3}(?=[\"']|[^\s\"']*\d)))[\"']?")
SECRET = (r"(?<![A-Z0-9])AKIA[A-Z0-9]{12,16}(?![A-Z0-9])"
          rf"|{SECRET_LABEL}(?:(?<=\")[^\"\n]{{6,}}(?=\")|(?<=')[^'\n]{{6,}}(?=')|[^\s\"']{{6,}})")
TITLE = r"(?:" + "|".join(t for ts in TITLES.values() for t in ts) + r")\.? "
WORD = r"\p{Lu}[\p{L}'-]+"
NAME = (rf"(?<![\p{{L}}\d])(?:{TITLE}{WORD}(?: {WORD})?"
        rf"|(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?:{'|'.join(g for gs in GIVEN.values() for g in gs)}) {WORD})")
ENTITY = "|".join((EMAIL, PHONE, IP, CARD, SECRET, NAME))


def parts(entity: Column) -> Column:
    """The values to replace in a detected entity: structs (kind, value). A name after a
    form of address gives one value per word, so a full name and a surname alone agree."""
    def one(kind: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    gender = F.when(entity.rlike("^(?:" + "|".join((*TITLES["f"], *GIVEN["f"])) + r")(?![\p{L}'-])"), F.lit("f")).otherwise(F.lit("m"))
    names = F.transform(F.split(F.regexp_replace(entity, f"^{TITLE}", ""), " "), lambda w: F.struct(
        F.concat(F.lit("name-"), gender, F.when(w.rlike(r"^\p{IsCyrillic}"), F.lit("-cyrillic")).otherwise(F.lit("-latin")))
        .alias("kind"), F.lower(w).alias("value")))
    return (F.when(entity.rlike(r"^[\w.+-]+@"), one("email", F.lower(entity)))
            .when(entity.rlike(f"^{PHONE}$"), one("phone", entity))
            .when(entity.rlike(r"^\d+(\.\d+){3}$"), one("ip", entity))
            .when(entity.rlike(f"^{CARD}$"), one("card", entity))
            .when(entity.rlike(f"^(?:{NAME})$"), names)
            .otherwise(one("secret", F.regexp_replace(entity, f"^{SECRET_LABEL}", ""))))


def refill(value: Column, digest: Column, keep: int = 0) -> Column:
    """`value` with letters and digits after the first `keep` characters drawn anew from
    `digest`, each from its own class and script; hexadecimal text stays hexadecimal. Of a value
    without letters and digits every character becomes a letter."""
    bare = ~value.rlike(r"[\p{L}\p{N}]")
    letters = F.when(value.rlike("^[0-9a-f]+$"), F.lit(6)).otherwise(F.lit(26))

    def draw(c: Column, i: Column) -> Column:
        def pick(alphabet: str, n: Column) -> Column:
            return F.substr(F.lit(alphabet), F.pmod(F.xxhash64(digest, i), n).cast("int") + 1, F.lit(1))

        small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        out = (F.when(i < keep, c).when(c.rlike("^[0-9]$"), pick("0123456789", F.lit(10)))
               .when(c.rlike("^[a-z]$"), pick(small, letters)).when(c.rlike("^[A-Z]$"), pick(large, F.lit(26)))
               .when(c.rlike(r"^[\x00-\x7F]$") & ~bare, c))
        for script, (lower, upper) in ALPHABETS.items():
            out = out.when(c.rlike(rf"^[\p{{Is{script}}}&&\p{{Lu}}]$"), pick(upper, F.lit(len(upper)))).when(
                c.rlike(rf"^[\p{{Is{script}}}&&\p{{L}}]$"), pick(lower, F.lit(len(lower))))
        return (out.when(c.rlike(r"^\p{Lu}$"), pick(large, F.lit(26))).when(c.rlike(r"^\p{N}$"), pick("0123456789", F.lit(10)))
                .when(c.rlike(r"^\p{L}$") | bare, pick(small, F.lit(26))).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def luhn_sum(number: Column) -> Column:
    """Sum of the payment-card checksum over all digits of a number; valid if divisible by 10."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    return let(digits, lambda ds: F.aggregate(positions(F.size(ds)), F.lit(0), lambda a, i: a + let(
        F.coalesce(F.get(ds, i).try_cast("int"), F.lit(0)) * (1 + i % 2),
        lambda x: x - F.when(x > 9, F.lit(9)).otherwise(F.lit(0)))))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The attempt-th surrogate of a value. Later attempts lengthen names and, from the fourth on,
    everything else but addresses, whose parts are freed from their length instead, so that there are
    always enough."""
    value = F.when((attempt > 3) & ~kind.isin("ip", "email"), F.concat(value, F.repeat(F.lit("0"), attempt - 3))).when(
        (attempt > 3) & (kind == "email"), F.concat(F.repeat(F.lit("a"), attempt - 3), value)).otherwise(value)
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt.cast("string")), 256)
    email = F.concat(refill(F.substring_index(value, "@", 1), digest), F.lit("@"),
                     refill(F.regexp_extract(value, r"@(.*)\.[^.]*$", 1), F.reverse(digest)), F.lit(".example"))

    def octet(o: Column, i: Column) -> Column:
        r = F.xxhash64(digest, i)
        return (F.when((F.length(o) == 3) | (attempt > 1), 100 + F.pmod(r, F.lit(156)))
                .when(F.length(o) == 2, 10 + F.pmod(r, F.lit(90))).otherwise(F.pmod(r, F.lit(10)))).cast("string")

    card = let(refill(value, digest), lambda c: F.when(luhn_sum(value) % 10 != 0, c).otherwise(let(
        F.concat(F.substr(c, F.lit(1), F.length(c) - 1), F.lit("0")),
        lambda open_: F.concat(F.substr(open_, F.lit(1), F.length(open_) - 1),
                               ((10 - luhn_sum(open_) % 10) % 10).cast("string")))))

    def name(script: str, gender: str) -> Column:
        def pick(choices: str, i: Column) -> Column:
            all_ = choices.split()
            return F.get(F.array(*map(F.lit, all_)), F.pmod(F.xxhash64(digest, i), F.lit(len(all_))).cast("int"))

        stem = F.transform(F.sequence(F.lit(1), 2 + attempt), lambda i: pick(SYLLABLES[script], i))
        return F.concat(F.array_join(stem, ""), pick(ENDINGS[script][gender], F.lit(0)))

    out = (F.when(kind == "email", email)
           .when((kind == "phone") & value.startswith("+"), refill(value, digest, keep=2))
           .when(kind == "ip", F.array_join(F.transform(F.split(value, r"\."), octet), "."))
           .when(kind == "card", card))
    for script in ENDINGS:
        for gender in ENDINGS[script]:
            out = out.when(kind == f"name-{gender}-{script}", name(script, gender))
    return out.when(value.startswith("AKIA"), refill(value, digest, keep=4)).otherwise(refill(value, digest))


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, value): adds `surrogate`.

    Each pass groups all surrogates; where several values share one, the earliest drawn
    keeps it and the others draw again. A surrogate that equals a real value of the corpus is also
    drawn again. Only addresses could run out: after 20 draws one may equal another real one."""
    drawn = values.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)).checkpoint()
        taken = drawn.select("kind", F.col("surrogate").alias("text"), F.struct("attempt", "value").alias("who"), F.lit(0).alias("real"))
        real = drawn.select("kind", F.col("value").alias("text"), F.lit(None).alias("who"), F.lit(1).alias("real"))
        owners = (taken.union(real).groupBy("kind", "text").agg(F.min("who").alias("who"), F.max("real").alias("real"),
                                                                F.count("who").alias("n"))
                  .filter("n > 1 or n = 1 and real = 1").select("kind", F.col("text").alias("surrogate"), "who", "real"))
        clash = (F.col("who").isNotNull() & ((F.col("who.value") != F.col("value"))
                                             | ((F.col("real") == 1) & ((F.col("attempt") < 20) | (F.col("surrogate") == F.col("value"))))))
        if owners.isEmpty():
            return drawn.drop("attempt")
        checked = drawn.join(owners, ["kind", "surrogate"], "left").withColumn("clash", clash).checkpoint()
        if checked.filter("clash").isEmpty():
            return drawn.drop("attempt")
        drawn = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_entities(docs: DataFrame, key: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Replaces `text` by its version without personal data and adds `n_replaced`.

    `key` is a secret: whoever knows it can test guesses against surrogates. Keep it to give
    entities the same surrogates in another run; without one, a new key is drawn and forgotten.

    Texts without entities, NULL and empty texts stay as they are, with 0 replaced. The
    surrogate of an entity depends on the entity, the key and the other entities only, so
    repeated rows and repeated entities agree; rows may share an id or have none. Other
    columns pass through; one named `n_replaced` is replaced."""
    text = F.col("text")
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    values = (docs.select(id_col, F.explode(F.array_distinct(F.flatten(F.transform(found, parts)))).alias("v"))
              .select(id_col, "v.kind", "v.value").distinct())
    table = draw_surrogates(values, key or secrets.token_hex(32))
    per_doc = (values.join(table, ["kind", "value"]).groupBy(F.col(id_col).alias("_id"))
               .agg(F.map_from_entries(F.collect_set(F.struct(F.concat("kind", F.lit(":"), "value"), "surrogate"))).alias("_new")))

    def renamed(entity: Column) -> Column:
        def cased(old: Column, new: Column) -> Column:
            return F.when((old == F.upper(old)) & (F.length(old) > 1), F.upper(new)).otherwise(F.initcap(new))

        def look_up(part: Column) -> Column:
            return F.try_element_at(F.col("_new"), F.concat(part["kind"], F.lit(":"), part["value"]))

        def both(ps: Column) -> Column:
            title = F.regexp_extract(entity, f"^{TITLE}", 0)
            old = F.split(F.substr(entity, F.length(title) + 1), " ")
            names = F.transform(ps, lambda p, i: cased(F.get(old, i), look_up(p)))
            return F.when(F.get(ps, F.lit(0))["kind"].startswith("name-"),
                          F.concat(title, F.concat_ws(" ", names))).when(
                F.get(ps, F.lit(0))["kind"] == "secret",
                F.concat(F.regexp_extract(entity, f"^{SECRET_LABEL}", 0), look_up(F.get(ps, F.lit(0))))).otherwise(
                look_up(F.get(ps, F.lit(0))))

        return let(parts(entity), both)

    def mentions(part: Column) -> Column:
        """Text between entities with the names of the entities around it replaced, too."""
        named = F.filter(F.map_entries("_new"), lambda e: e["key"].startswith("name-"))

        def swap(text: Column, e: Column) -> Column:
            old = F.substring_index(e["key"], ":", -1)
            before, after = F.lit(r"(?<![\p{L}'-])"), F.lit(r"(?![\p{L}-])")
            text = F.regexp_replace(text, F.concat(before, F.upper(old), after), F.upper(e["value"]))
            return F.regexp_replace(text, F.concat(before, F.lit(r"(?=\p{Lu})(?iu:"), old, F.lit(")"), after), F.initcap(e["value"]))

        return F.when(F.size(named) > 0, F.aggregate(named, part, swap)).otherwise(part)

    between = F.transform(F.split(text, ENTITY, -1), mentions)
    woven = F.array_join(F.flatten(F.zip_with(between, F.transform(found, renamed),
                                              lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    out = docs.drop("n_replaced").join(per_doc, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return out.withColumns({
        "n_replaced": F.when(F.col("_new").isNull(), F.lit(0)).otherwise(F.size(found)),
        "text": F.when(F.col("_new").isNull(), text).otherwise(woven)}).drop("_id", "_new")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_entities(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "text", "n_replaced")
