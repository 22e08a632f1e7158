"""Personal data replaced by surrogates, in column expressions only.

E-mail addresses, phone numbers, payment cards, IPv4 addresses, social security
numbers and names are found in whole texts.  Names are what follows a title or an
introduction, and common given names with a surname.  Each distinct entity
gets one surrogate, derived from a secret key, of the same type: the same
writing of separators and letter case, a valid check digit on cards, a name of
the same gender, by its title or else by the given name, in the script of the original.  Two entities never share a
surrogate and no surrogate is an entity of the corpus; mentions of one entity in
other spellings get the same surrogate in their own spelling.

Names are replaced word by word, so a full name and the surname alone stay
recognisable as one person.  The words of a name are also replaced
where the same text has them by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.llm.tables import keyed_rows, sized
from lethe.session import checkpoint

ROUNDS = 40  # attempts at a free surrogate before the job fails

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}_.+%-])[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IPV4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\p{L}\p{N}+])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
PHONE = (r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
         r"|(?<![\p{L}\p{N}(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)")
# Titles by the gender they state.
MALE = "Mr|Sir|Herr|Monsieur|Señor|Господин|Κύριος"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа|Κυρία"
EITHER = "Dr|Prof|Doctor|Professor|Доктор|Профессор|Δρ"
INTRODUCTION = "[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут|[Μμ]ε λένε"
# Common given names.
MEN = ("Alexander|Andrew|Anthony|Antonio|Carlos|Charles|Christopher|Daniel|David|Edward|Francisco|George|Hans|Henry|"
       "James|Jean|John|Joseph|José|Juan|Jürgen|Klaus|Luis|Manuel|Matthew|Michael|Michel|Nicolas|Paul|Peter|Philippe|"
       "Pierre|Richard|Robert|Stefan|Steven|Thomas|Wolfgang|William")
WOMEN = ("Alice|Andrea|Ana|Anna|Barbara|Camille|Carmen|Catherine|Claudia|Elena|Elizabeth|Emily|Emma|Isabel|Jennifer|"
         "Jessica|Julia|Karen|Laura|Linda|Lisa|Lucía|Margaret|María|Maria|Marie|Mary|Monika|Nancy|Nathalie|Patricia|"
         "Petra|Sabine|Sandra|Sarah|Sophie|Susan|Susanne|Ursula")
# A hyphen or apostrophe belongs to a name between letters, but not before a possessive s.
WORD = r"\p{Lu}(?:\p{L}|['-](?=\p{L})(?!s(?!\p{L})))+"
LEAD = rf"(?:(?:{MALE}|{FEMALE}|{EITHER}|{INTRODUCTION})\.? )"
NAME = rf"(?<!\p{{L}})(?:{LEAD}++{WORD}(?: {WORD})?|(?:{MEN}|{WOMEN}) {WORD})"
ANY = "|".join((EMAIL, IPV4, SSN, CARD, PHONE, NAME))
ANY_OR_WORD = rf"{ANY}|(?<!\p{{L}}){WORD}"

# Syllables that surrogate names are built from, and endings by gender, per script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ka ke ko la le lo ma me mi mo na ne ni no pa ra re ri ro sa se so ta te ti to va ve vi".split(),
    "cyrillic": "ба бе бо да де до га ка ке ко ла ле ло ма ме ми мо на не ни но па ра ре ри ро са се со та те ти то ва ве ви".split(),
    "greek": "βα βε βο δα δε δο γα κα κε κο λα λε λο μα με μι μο να νε νι νο πα ρα ρε ρι ρο σα σε σο τα τε τι το φα φε φι".split(),
}
ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("νος", "να")}


def _draw(seed: Column, place: Column, size: int) -> Column:
    """A number below ``size`` that depends on the keyed seed and a place."""
    return F.pmod(F.xxhash64(seed, place), F.lit(size)).cast("int")


def _chars(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _kind(mention: Column) -> Column:
    whole = lambda pattern: mention.rlike(rf"^(?:{pattern})$")
    return (F.when(mention.contains("@"), "email").when(whole(rf"(?:{_OCTET}\.){{3}}{_OCTET}"), "ip")
            .when(whole(r"\d{3}-\d{2}-\d{4}"), "ssn").when(whole(r"\d(?:[ -]?\d){12,18}"), "card")
            .when(mention.rlike(r"^[+(\d]"), "phone").otherwise("name"))


def _entity(kind: Column, mention: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (F.when(kind == "phone", F.right(_digits(mention), F.lit(10)))
            .when(kind.isin("card", "ssn"), _digits(mention)).otherwise(F.lower(mention)))


def _like(seed: Column, value: Column) -> Column:
    """Letters and digits drawn anew, everything else kept."""
    letters = F.array(*(F.lit(chr(97 + i)) for i in range(26)))
    return F.array_join(F.transform(_chars(value), lambda c, i: F.when(
        c.rlike(r"[0-9]"), _draw(seed, i, 10).cast("string")).when(
        c.rlike(r"\p{L}"), F.element_at(letters, _draw(seed, i, 26) + 1)).otherwise(c)), "")


def _with_check_digit(digits: Column) -> Column:
    """The last digit replaced so that the number passes the Luhn test."""
    n = F.length(digits)
    body = _chars(F.left(digits, n - 1))

    def doubled(c, i):
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when((n - i) % 2 == 0, twice).otherwise(d)

    total = F.aggregate(F.transform(body, doubled), F.lit(0), lambda a, x: a + x)
    return F.concat(F.left(digits, n - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _by_script(entity: Column, make) -> Column:
    return (F.when(entity.rlike(r"\p{IsCyrillic}"), make("cyrillic"))
            .when(entity.rlike(r"\p{IsGreek}"), make("greek")).otherwise(make("latin")))


def _stem(seed: Column, entity: Column, attempt: Column) -> Column:
    """A name without its ending; each attempt has a syllable more to draw from."""
    def make(script):
        table = F.array(*map(F.lit, SYLLABLES[script]))
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda k: F.element_at(
            table, _draw(seed, k, len(SYLLABLES[script])) + 1)), "")
    return _by_script(entity, make)


def _with_ending(stem: Column, gender: Column) -> Column:
    return F.concat(stem, _by_script(stem, lambda script: F.when(gender == "f", ENDINGS[script][1]).otherwise(ENDINGS[script][0])))


def _surrogate(seed: Column, kind: Column, entity: Column, attempt: Column) -> Column:
    octets = F.concat_ws(".", (_draw(seed, F.lit(1), 223) + 1).cast("string"),
                         *(_draw(seed, F.lit(i), 256).cast("string") for i in (2, 3, 4)))
    at = F.instr(entity, "@")
    top = F.regexp_extract(entity, r"\.[^.]+$", 0)  # the last label of the domain stays
    own = F.substring(entity, F.lit(1), F.length(entity) - F.length(top))
    email = F.concat(_like(seed, F.concat(F.repeat(F.lit("x"), attempt), own)), top)  # longer with each attempt
    number = F.concat((_draw(seed, F.lit(-1), 8) + 2).cast("string"),
                      _like(seed, F.substring(entity, F.lit(2), F.length(entity))))
    return (F.when(kind == "email", F.when(at > 0, email)).when(kind == "ip", octets)
            .when(kind == "card", _with_check_digit(number)).when(kind == "name", _stem(seed, entity, attempt))
            .otherwise(number))


def _written_like(kind: Column, surrogate: Column, mention: Column) -> Column:
    """The surrogate in the mention's spelling."""
    before = F.length(_digits(mention)) - F.length(surrogate)  # a country code stays
    digits = F.array_join(F.transform(_chars(mention), lambda c, i: F.when(
        c.rlike(r"[0-9]") & (F.length(_digits(F.substring(mention, F.lit(1), i + 1))) > before),
        F.substring(surrogate, F.length(_digits(F.substring(mention, F.lit(1), i + 1))) - before, F.lit(1))
    ).otherwise(c)), "")
    loud = (F.upper(mention) == mention) & (F.lower(mention) != mention)
    return (F.when(kind.isin("phone", "card", "ssn"), digits).when(loud, F.upper(surrogate))
            .when(kind == "name", F.initcap(surrogate)).otherwise(surrogate))


def _gender(lead: Column, given: Column) -> Column:
    """By the title that leads a name; without one that tells, by the given name."""
    titled = lambda titles: lead.rlike(rf"(?<!\p{{L}})(?:{titles})(?!\p{{L}})")
    return (F.when(titled(FEMALE), "f").when(titled(MALE), "m").when(given.rlike(rf"^(?:{WOMEN})$"), "f")
            .when(given.rlike(rf"^(?:{MEN})$"), "m").when(given.rlike("[aаяαη]$"), "f").otherwise("m"))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, entity); for a word of a name, its stem.

    Surrogates that two entities drew, or that are entities themselves, are drawn
    again with the next attempt number until all are free.
    """
    waiting = entities.withColumn("attempt", F.lit(0))
    done = None
    endings = "|".join(e for pair in ENDINGS.values() for e in pair)
    stem = F.regexp_replace("entity", f"(?:{endings})$", "")
    real = entities.select(F.col("kind").alias("_kind"), F.when(F.col("kind") == "name", stem)
                           .otherwise(F.col("entity")).alias("_entity")).distinct()
    for _ in range(ROUNDS):
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", F.col("attempt").cast("string")), 256)
        drawn = (waiting.withColumn("surrogate", _surrogate(seed, F.col("kind"), F.col("entity"), F.col("attempt")))
                 .join(real, (F.col("kind") == F.col("_kind")) & (F.col("surrogate") == F.col("_entity")), "left"))
        if done is not None:
            taken = done.select(F.col("kind").alias("_k"), F.col("surrogate").alias("_s"))
            drawn = drawn.join(taken, (F.col("kind") == F.col("_k")) & (F.col("surrogate") == F.col("_s")), "left")
        else:
            drawn = drawn.withColumn("_s", F.lit(None).cast("string"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity"))
        drawn = checkpoint(drawn.withColumn("_free", F.col("_entity").isNull() & F.col("_s").isNull() & (first == 1))
                           .select("kind", "entity", "attempt", "surrogate", "_free"))
        free = drawn.filter("_free").select("kind", "entity", "surrogate")
        done = free if done is None else done.unionByName(free)
        waiting = drawn.filter("NOT _free").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return done
    raise ValueError(f"entities without a free surrogate after {ROUNDS} attempts")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``.

    All other columns pass through, whatever their names.  Adds ``n_entities``,
    the number of mentions replaced.  A null text stays null and an empty one
    empty.  Rows that repeat get equal texts.  Reruns with the same key and
    rows agree.
    """
    # The row travels as one value, so that its column names cannot clash with working ones.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    own = keyed_rows(docs.select(F.struct(*columns).alias("row")), "id").withColumn("text", F.col("row.text"))
    mentions = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = (own.select("id", F.explode(F.array_distinct(mentions)).alias("mention"))
             .withColumn("kind", _kind(F.col("mention")))
             .withColumn("lead", F.when(F.col("kind") == "name", F.regexp_extract("mention", f"^{LEAD}*", 0)).otherwise(""))
             .withColumn("bare", F.substring("mention", F.length("lead") + 1, F.length("mention")))
             .withColumn("parts", F.when(F.col("kind") == "name", F.split("bare", " ")).otherwise(F.array("bare")))
             .withColumn("gender", _gender(F.col("lead"), F.col("parts")[0]))
             .select("id", "mention", "kind", "lead", "gender", F.posexplode("parts").alias("at", "part"))
             .withColumn("entity", _entity(F.col("kind"), F.col("part"))))
    found = checkpoint(found)
    table = surrogate_table(checkpoint(found.select("kind", "entity").distinct()), key)
    found = checkpoint(found.join(table, ["kind", "entity"]).withColumn("surrogate", F.when(
        F.col("kind") == "name", _with_ending(F.col("surrogate"), F.col("gender"))).otherwise(F.col("surrogate"))))
    written = lambda mention: _written_like(F.col("kind"), F.col("surrogate"), F.col(mention))
    whole = (found.groupBy("id", "mention", "lead").agg(F.array_sort(F.collect_list(F.struct("at", written("part").alias("to")))).alias("parts"))
             .select("id", "mention", F.lit(0).alias("rank"),
                     F.concat("lead", F.array_join("parts.to", " ")).alias("to")))
    # A name's words by themselves, in each letter case; whole mentions go first.
    cases = F.array_distinct(F.array("part", F.upper("part"), F.initcap("part")))
    words = (found.filter("kind = 'name'").select("id", "kind", "surrogate", F.explode(cases).alias("mention"))
             .select("id", "mention", F.lit(1).alias("rank"), written("mention").alias("to")))
    maps = (whole.unionByName(words).groupBy("id", "mention").agg(F.min(F.struct("rank", "to")).alias("best"))
            .select(F.col("id").alias("of"), F.struct("mention", F.col("best.to").alias("to")).alias("pair"))
            .groupBy("of").agg(F.map_from_entries(F.collect_list("pair")).alias("swap")))
    maps = sized(checkpoint(maps), entries="swap")
    mentions = F.regexp_extract_all("text", F.lit(ANY_OR_WORD), F.lit(0))
    pieces = F.split("text", ANY_OR_WORD, -1)
    swapped = F.concat(F.transform(mentions, lambda m: F.coalesce(F.try_element_at("swap", m), m)), F.array(F.lit("")))
    text = F.array_join(F.flatten(F.transform(F.arrays_zip(pieces.alias("a"), swapped.alias("b")),
                                              lambda z: F.array(z["a"], z["b"]))), "")
    changed = F.col("swap").isNotNull() & F.col("text").isNotNull()
    n = F.size(F.filter(mentions, lambda m: F.map_contains_key("swap", m)))
    out = own.join(maps, F.col("id") == F.col("of"), "left").select(
        "row", F.when(changed, text).otherwise(F.col("text")).alias("written"),
        F.when(changed, n).otherwise(0).cast("long").alias("replaced"))
    kept = [F.col("written" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c != "n_entities"]
    return out.select(*kept, F.col("replaced").alias("n_entities"))
