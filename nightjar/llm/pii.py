"""Personal data in texts: patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
check digit; they are the protected entities.  A name or nickname has no pattern,
but where it appears, one and the same entity tends to stand close by.  So for
every word in or near an entity the whole corpus is asked how often the word occurs at
all, and how often beside that entity.  A word whose occurrences predict the
entity with at least ``MIN_SHARE`` probability, which tells ``MIN_BITS`` or more
bits about it, discloses it and is generalised wherever it stands.  (Sanchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization",
2016.)  Copies of one text count as one witness, and ``MIN_CONTEXTS`` different
ones are needed.  Most entities appear once or twice in a corpus, and there a name
shows by being part of the address it stands beside; for such a word one is enough.

Words are letters only; their counts come from all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import NO_LETTER, small_batches, words_of
from nightjar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
NEAR_WORDS = 4
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
MIN_BITS = 6.0
TERMS_A_PASS = 2_000_000
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all entities, by kind and start; a match that fails
    its check is passed over as a whole."""
    found = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += (("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15)
    return found


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every entity found, and for every word in and near it: the entity, the
    word (0 for the entity itself), a hash of all words around, and whether the word
    is both part of the entity and beside it."""
    for batch in batches:
        held = [(t, s) for t in batch.column(0).to_pylist() if t and (s := pattern_spans(t))]
        rows: list[tuple[int, int, int, bool]] = []
        for part in words_of(pa.array([t for t, _ in held], pa.string()), lower=True, breaks=NO_LETTER):
            bounds, (begins, _) = part.bounds(), part.characters()
            for (text, spans), a, b in zip(held[part.first:part.last], bounds, bounds[1:]):
                for kind, start, end in spans:
                    first, last = a + np.searchsorted(begins[a:b], (start, end))
                    near = part.hash[max(a, first - NEAR_WORDS):min(b, last + NEAR_WORDS)]
                    named = set(part.hash[first:last].tolist()) & {*part.hash[max(a, first - NEAR_WORDS):first].tolist(), *part.hash[last:min(b, last + NEAR_WORDS)].tolist()}
                    entity = xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}")
                    context = xxhash.xxh64_intdigest(near.tobytes())
                    rows += ((entity, w, context, w in named) for w in (0, *near.tolist()))
        found = np.array(rows, np.uint64).reshape(-1, 4).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], names=["entity", "term", "context", "named"])


def _places(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The position of every word in ``terms``, -1 if it has none."""
    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[place] == words, place, -1)


def _parts(terms: DataFrame) -> Iterator[Broadcast]:
    """The different terms as sorted arrays of bounded size, at least one, each
    with 0 for no word."""
    terms = terms.select("term").distinct().checkpoint()
    parts = 1 + terms.count() // TERMS_A_PASS
    for k in range(parts):
        rows = terms.filter(F.pmod("term", F.lit(parts)) == k).toArrow().column("term").to_numpy()
        yield terms.sparkSession.sparkContext.broadcast(np.unique(np.append(rows.view(np.uint64), np.uint64(0))))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``term``, a word's hash, of every word that gives an entity away."""
    texts = small_batches(docs).select("text")
    near = (texts.mapInArrow(_mentions, "entity long, term long, context long, named long")
            .groupBy("entity", "term", "context").agg(F.count("*").alias("n"), F.max("named").alias("named"))
            .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"), F.max("named").alias("named")).checkpoint())
    pairs = near.filter((F.col("term") != 0) & ((F.col("contexts") >= MIN_CONTEXTS) | (F.col("named") > 0)))
    counts = []
    for terms in _parts(pairs):
        def count(batches: Iterator[pa.RecordBatch], terms=terms) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(terms.value), np.int64)
            for batch in batches:
                for part in words_of(batch.column(0), lower=True, breaks=NO_LETTER):
                    place = _places(terms.value, part.hash)
                    total += np.bincount(place[place >= 0], minlength=len(total))
                    total[0] += len(place)
            yield pa.RecordBatch.from_arrays([pa.array(terms.value.view(np.int64)), pa.array(total)], names=["term", "n"])

        counts.append(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("everywhere")))
    everywhere = reduce(DataFrame.union, counts).checkpoint()
    words = (everywhere.filter("term = 0").first() or (0, 0))[1]
    mentions = near.filter("term = 0").select("entity", F.col("together").alias("mentions"))
    share = F.col("together") / F.col("everywhere")
    return (pairs.join(everywhere, "term").join(mentions, "entity")
            .filter((share >= MIN_SHARE) & (F.log2(share * F.lit(words) / F.col("mentions")) >= MIN_BITS))
            .select("term").distinct())


def _term_spans(texts: pa.Array, terms: np.ndarray, spans: list[list[Span]]) -> None:
    """Adds to every text's spans those of the terms outside them."""
    if len(terms) < 2:
        return
    for part in words_of(texts, lower=True, breaks=NO_LETTER):
        hits = np.flatnonzero(_places(terms, part.hash) > 0)
        if len(hits):
            begin, end = part.characters()
            for text, s, e in zip(part.text[hits].tolist(), begin[hits].tolist(), end[hits].tolist()):
                own = spans[part.first + text]
                if all(e <= a or s >= b for _, a, b in own):
                    own.append((TERM, s, e))


def _redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in square brackets."""
    done, pieces = 0, []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += (text[done:start], f"[{kind.upper()}]")
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if pieces else text


def _marked(docs: DataFrame, keep: list[str], terms: DataFrame | None, redact: bool) -> DataFrame:
    """``_text``, ``spans`` and the columns ``keep`` of every document; with
    ``redact`` the text without its personal data, made in the same pass."""
    rows = small_batches(docs).select(F.col("text").alias("_text"), F.lit(None).cast(SPANS).alias("spans"), *keep)
    parts = list(_parts(disclosing_terms(docs) if terms is None else terms))
    for known in parts:
        def run(batches: Iterator[pa.RecordBatch], known=known, last=known is parts[-1]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(0)
                spans = [[(s["kind"], s["start"], s["end"]) for s in found] if found is not None else pattern_spans(text or "")
                         for text, found in zip(texts.to_pylist(), batch.column(1).to_pylist())]
                _term_spans(texts, known.value, spans)
                if redact and last:
                    texts = pa.array(map(_redacted, texts.to_pylist(), spans), pa.string())
                column = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], batch.column(1).type)
                yield pa.RecordBatch.from_arrays([texts, column, *batch.columns[2:]], names=batch.schema.names)

        rows = rows.mapInArrow(run, rows.schema)
    return rows


def with_spans(docs: DataFrame, keep: list[str], terms: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` of every document and ``spans``: kind, start and end
    (in code points) of every entity by kind and start, then of every term.

    terms: what ``disclosing_terms`` returned, found anew if left out.  Null and
    empty texts have no spans; repeated rows stay.  ``spans`` takes the place of a
    kept column of that name.
    """
    keep = [c for c in keep if c.lower() != "spans"]
    return _marked(docs, keep, terms, False).select(*keep, "spans")


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with every entity and disclosing term replaced by its kind
    in square brackets; other columns stay as they are."""
    names = docs.columns
    plain = docs.toDF(*(f"_{i}" if c != "text" else c for i, c in enumerate(names)))
    clean = _marked(plain, [c for c in plain.columns if c != "text"], None, True)
    return clean.select(*(F.col("_text" if c == "text" else f"_{i}").alias(c) for i, c in enumerate(names)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts by kind, the spans
    and a checksum of those found by pattern."""
    found = with_spans(read_table(spark, tables, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s.kind != TERM)
    kinds = F.col("spans.kind")
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
