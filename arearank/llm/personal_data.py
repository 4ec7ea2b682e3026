"""Personal data in texts: known forms, and identifiers found by the words before them.

E-mail and network addresses, card and phone numbers have forms of their own. They seed a
search for identifiers without one: the words that stand before seeds become patterns, and
a pattern is trusted if enough of what follows it is known. Identifiers that follow a trusted
pattern count as personal data too, and as known where they follow other patterns, so trust
spreads over the graph of patterns and identifiers until it reaches no further pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.sources.files import materialize

KINDS = ("email", "ip", "card", "phone", "context")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Only the start of a run of digits can be the leftmost match, so others aren't tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY = re.compile("[0-9@]")

#: What may be an identifier: at least so many digits in one unbroken token.
LEAST_DIGITS = 5
TOKEN = re.compile(r"\S+")
BEFORE = re.compile(r"([^\W\d_]+)\W+([^\W\d_]+)\W*$")
#: A single word is a label if a sign of its own parts it from the value, or if it begins the line.
LABEL = re.compile(r"(?<!\w)([^\W\d_]+)[^\w:=#]*[:=#]\W*$")
FIRST = re.compile(r"\W*([^\W\d_]+)\W*$")
CONTEXT_CHARS = 80
#: What a trusted pattern has at least, in distinct values: seeds, known values, and known
#: values among all. The share keeps out words that stand before numbers of any kind.
LEAST_SEEDS = 3
LEAST_KNOWN = 4
LEAST_SHARE = 0.25


def _passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Works outwards from each @, so long text without an address takes no longer."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def known_data(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end (exclusive) of all known forms, by kind and start."""
    if not ANY.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _patterns(text: str, end: int) -> list[str]:
    least = max(0, end - CONTEXT_CHARS)
    line = text.rfind("\n", least, end) + 1
    before = text[max(line, least) : end]
    words = BEFORE.search(before)
    label = LABEL.search(before) or (FIRST.match(before) if line or not least else None)
    found = [f"{words[1]} {words[2]}".lower()] if words else []
    return [*found, f"{label[1]}:".lower()] if label else found


def _mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and possible identifiers, once for each pattern before them on their line: the
    last two words, and the last one if it is a label."""
    places = [(start, end, True) for _, start, end in known]
    taken, after = sorted(places), 0
    for m in TOKEN.finditer(text) if ANY.search(text) else ():
        token = m[0].strip(".,;:!?\"'()[]{}<>*#$%&|")
        if sum(c.isdecimal() for c in token) < LEAST_DIGITS:
            continue
        start = m.start() + m[0].index(token)
        while after < len(taken) and taken[after][1] <= start:
            after += 1
        if after == len(taken) or taken[after][0] >= start + len(token):
            places.append((start, start + len(token), False))
    out = []
    for start, end, seed in places:
        for pattern in _patterns(text, start):
            out.append({"start": start, "end": end, "pattern": pattern, "value": text[start:end], "seed": seed})
    return out


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns to rely on, from rows of ``pattern``, ``value`` and ``seed``.

    Seeds are known from the start, and so is every value of a pattern once it is trusted. As
    known values never become unknown, the search ends, with the same patterns in any order."""
    links = materialize(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("known")))
    n_known = F.sum(F.col("known").cast("long"))
    seeded = links.groupBy("pattern").agg(n_known.alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    links = materialize(links.join(seeded.select("pattern"), "pattern"))
    before = 0
    while True:
        rated = links.groupBy("pattern").agg(n_known.alias("known"), F.count("*").alias("values"))
        enough = (F.col("known") >= LEAST_KNOWN) & (F.col("known") >= LEAST_SHARE * F.col("values"))
        trusted = materialize(rated.where(enough).select("pattern"))
        now = trusted.count()
        if now == before:
            return trusted
        before = now
        reached = links.join(trusted, "pattern").select("value").distinct().withColumn("reached", F.lit(True))
        known = F.col("known") | F.coalesce("reached", F.lit(False))
        links = materialize(links.join(reached, "value", "left").select("pattern", "value", known.alias("known")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, known, found)`` for every row: kind number (into ``KINDS``), start and end
    (exclusive) of the known forms and of the identifiers found by context, each by kind and
    start. A null text has neither. Rows equal in id and text get equal results."""
    kind = docs.schema[id_col].dataType.simpleString()
    span = "struct<kind:int,start:int,end:int>"
    mention = "struct<start:int,end:int,pattern:string,value:string,seed:boolean>"

    def task():
        def step(columns):
            known = [known_data(t or "") for t in columns[2]]
            return {
                "id": columns[0],
                "version": columns[1],
                "known": [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in known],
                "mentions": [_mentions(t or "", spans) for t, spans in zip(columns[2], known)],
            }

        return step

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), text_col)
    texts = materialize(
        map_columns(rows, f"id {kind}, version long, known array<{span}>, mentions array<{mention}>", task)
    )
    mentions = texts.select("id", "version", F.explode("mentions").alias("m")).select("id", "version", "m.*")
    found = (
        mentions.where("not seed")
        .join(trusted_patterns(mentions), "pattern")
        .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.sort_array(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end"))).alias("found"))
    )
    same = texts["id"].eqNullSafe(found["_id"]) & (texts["version"] == found["_version"])
    none = F.array().cast(f"array<{span}>")
    return texts.join(found, same, "left").select(
        F.col("id").alias(id_col), "known", F.coalesce("found", none).alias("found")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[counted(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "found")).alias("spans"),
    )
