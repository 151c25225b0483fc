"""Find and mask personal data: direct identifiers, and terms that give them away.

Email addresses, network addresses, card and phone numbers are protected
entities. The words written around them across the corpus are then measured:
a term that mostly occurs next to one and the same entity discloses it, even
where the entity itself is masked, so every occurrence of such a term is
masked as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.membership import MembershipFilter
from meterline.llm.words import LETTERS, Words, text_blocks

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "term")

#: Words on either side of an entity that count as written around it.
NEIGHBOURS = 5

#: Different surroundings in which a term must occur next to an entity; copies of a passage count once.
LEAST_CONTEXTS = 2

#: A term is masked if the entity, once the term is seen, carries at most so many bits of surprise.
MOST_BITS = 1.0

#: Bits of surprise that a masked term's entity may carry at the far end of a one-sided confidence
#: interval, and the normal quantile of that interval (90 %). Few surroundings make it wide.
MOST_BITS_SURE, QUANTILE = 2.0, 1.2816

#: Occurrences of terms that a task collects before it passes their counts on.
OCCURRENCES_AT_ONCE = 1 << 21

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

Span = tuple[int, int, int]  # start, position in KINDS, end


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in the whole text of each document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (digest of those spans), ``spans`` (all spans as
    ``kind:start:end`` in code points, the end exclusive, by start and kind,
    comma-joined) and ``n_term`` (disclosing terms). Null and empty texts have
    no spans.
    """
    known = disclosing_terms(docs)
    scanned = _scan(docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("row"), "text"), known,
                    keep_text=False).checkpoint()
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS[:4])]
    name = F.array(*map(F.lit, KINDS))
    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(
        ":", F.get(name, x["kind"]), x["start"], x["end"])), ",")
    clear, unclear = _exact(scanned, known)
    return clear.unionByName(unclear).select(
        "row.doc_id", *counts, "base_sha256", listed.alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_term"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents, all their columns, with every span replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced together, by the kind of the first. Null
    texts stay null.
    """
    known = disclosing_terms(docs)
    others = [F.col(c) for c in docs.columns if c.lower() != "text"]
    scanned = _scan(docs.select(F.struct(F.lit(0), *others).alias("row"), "text"), known, keep_text=True)
    clear, unclear = _exact(scanned, known)
    masked = clear.select("row", "text").union(
        unclear.select("row", "text", "spans").mapInArrow(_mask, scanned.select("row", "text").schema))
    return masked.select(*(F.col("text") if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Hashes of the terms that give an entity away, as column ``term``.

    For term t and entity e, P(e | t) is the share of t's occurrences in all
    documents that lie next to e or in it. The surprise left in e is -log2 P(e | t).
    The share's Wilson bound, with each different surroundings as one trial,
    tells a name written twice beside its owner's address from a chance meeting.
    """
    texts = docs.select("text").filter(F.col("text").isNotNull())
    around = texts.mapInArrow(_surroundings, "term long, entity long, context long")
    together = (around.groupBy("term", "entity", "context").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("term", "entity").agg(F.sum("n").alias("n"), F.count("context").alias("contexts"))
                      .filter(F.col("contexts") >= LEAST_CONTEXTS)
                      .groupBy("term", "contexts").agg(F.max("n").alias("beside")).checkpoint())
    candidates = MembershipFilter.of(together.select("term"))
    everywhere = (texts.mapInArrow(lambda batches: _occurrences(batches, candidates), "term long, n long")
                       .groupBy("term").agg(F.sum("n").alias("n")))
    share = F.least(F.col("beside") / F.col("n"), F.lit(1.0))
    return (together.join(everywhere, "term")
                    .filter((-F.log2(share) <= MOST_BITS) & (-F.log2(_least_share(share, F.col("contexts"))) <= MOST_BITS_SURE))
                    .select("term").distinct().checkpoint())


def _least_share(share: Column, trials: Column) -> Column:
    """The lower Wilson bound of a share seen in so many trials."""
    extra = QUANTILE**2 / trials
    return (share + extra / 2 - F.sqrt(extra * (share * (1 - share) + extra / 4))) / (1 + extra)


def find_entities(text: str) -> list[Span]:
    """Direct identifiers in a text: per kind leftmost matches that do not overlap, in order of start and kind."""
    spans: list[Span] = []
    seen = end = 0
    while (at := text.find("@", seen)) >= 0:
        before = text[max(seen, end) : at]
        seen = at + 1
        length = len(before) - len(before.rstrip(_LOCAL))
        if length and (match := _DOMAIN.match(text, at)):
            end = match.end()
            spans.append((at - length, 0, end))
    for match in _DOTTED.finditer(text):
        parts, start = match[0].split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            stop = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts[i : i + 4]):
                spans.append((start, 1, stop))
            start = stop + 1
    for match in _DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(x.isdigit() for x in match[0]) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _hashes(terms: list[str]) -> np.ndarray:
    """The hash of each term, equal to its hash as a word of a text."""
    return Words(pa.array(terms, pa.string()), LETTERS).hashes.view(np.int64)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word next to or in an entity, with the entity and a hash of the other words around."""
    reach = 40 * NEIGHBOURS  # in characters; longer words are not terms
    for batch in text_blocks(batches):
        terms, entities, contexts = [], [], []
        for text in batch.column("text").to_pylist():
            for start, _, end in find_entities(text):
                near = [*_WORD.findall(text, max(0, start - reach), start)[-NEIGHBOURS:],
                        *_WORD.findall(text, end, end + reach)[:NEIGHBOURS]]
                entity = text[start:end].lower()
                for i, term in enumerate(near):
                    if not term.isdigit():
                        terms.append(term)
                        entities.append(_digest(entity))
                        contexts.append(_digest(" ".join(near[:i] + near[i + 1 :])))
                # A name that is part of the entity points to it there too, but in no surroundings.
                inside = _WORD.findall(entity)
                terms += inside
                entities += [_digest(entity)] * len(inside)
                contexts += [None] * len(inside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_hashes(terms)), pa.array(entities, pa.int64()), pa.array(contexts, pa.int64())],
            ["term", "entity", "context"])


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def _occurrences(batches: Iterator[pa.RecordBatch], candidates: MembershipFilter) -> Iterator[pa.RecordBatch]:
    """How often each candidate term occurs, added up over many texts of a task."""
    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate([*waiting, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    waiting: list[np.ndarray] = []
    for batch in text_blocks(batches):
        hashes = Words(batch.column("text"), LETTERS).hashes
        waiting.append(hashes[candidates.may_hold(hashes)])
        if sum(map(len, waiting)) > OCCURRENCES_AT_ONCE:
            yield counted(waiting)
            waiting = []
    yield counted(waiting)


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _scan(docs: DataFrame, known: DataFrame, keep_text: bool) -> DataFrame:
    """Add each text's entities, and places of words that may be disclosing terms, to ``row``.

    With ``keep_text`` the text is kept too, already masked where it holds no such word.
    """
    terms = MembershipFilter.of(known)
    row = docs.schema["row"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = batch.column("text").to_pylist()
            base = [find_entities(x or "") for x in texts]
            digests = [hashlib.sha256(_listed(x).encode()).hexdigest() for x in base]
            maybe = _possible_terms(batch.column("text"), terms)
            kept = [pa.array([mask(text, spans) if spans and not unsure else text
                              for text, spans, unsure in zip(texts, base, maybe)], pa.string())] if keep_text else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *kept, _structs(base, ("start", "kind", "end")), pa.array(digests),
                 _structs(maybe, ("start", "end", "term"))],
                ["row", *["text"] * keep_text, "base", "base_sha256", "maybe"])

    return docs.mapInArrow(scan, f"row {row}, {'text string,' * keep_text} base {_SPANS}, base_sha256 string, "
                                 "maybe array<struct<start:int,end:int,term:long>>")


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _structs(rows: list[list[tuple]], names: tuple[str, ...]) -> pa.Array:
    flat = [x for row in rows for x in row]
    types = [pa.int64() if name == "term" else pa.int32() for name in names]
    fields = [pa.array([x[i] for x in flat], kind) for i, kind in enumerate(types)]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32),
                                    pa.StructArray.from_arrays(fields, names))


def _possible_terms(texts: pa.Array, terms: MembershipFilter) -> list[list[tuple[int, int, int]]]:
    words = Words(texts, LETTERS)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    at = np.flatnonzero(terms.may_hold(words.hashes))
    if len(at):
        characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # begun before each byte
        owner = np.searchsorted(words.bounds, at, side="right") - 1
        first = characters[words.first_byte[owner]]
        for i, start, end, term in zip(owner, characters[words.start[at]] - first, characters[words.end[at]] - first,
                                       words.hashes[at].view(np.int64)):
            found[i].append((start, end, term))
    return found


def _exact(scanned: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``spans``: the entities and those possible terms that are disclosing terms.

    Returns the texts without possible terms, and the few others, which alone pass through a join.
    """
    clear = scanned.filter(F.size("maybe") == 0).withColumn("spans", F.col("base"))
    held = [c for c in scanned.columns if c != "maybe"]
    unclear = scanned.filter(F.size("maybe") > 0).withColumn("id", F.monotonically_increasing_id())
    sure = (unclear.select("id", F.explode("maybe").alias("x")).select("id", "x.*")
                   .join(known.withColumn("known", F.lit(True)), "term")
                   .groupBy("id").agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end")).alias("terms")))
    empty = F.array().cast(_SPANS)
    joined = (unclear.join(sure, "id", "left")
                     .withColumn("spans", F.array_sort(F.concat("base", F.coalesce(F.col("terms").cast(_SPANS), empty)))))
    return clear.select(*held, "spans"), joined.select(*held, "spans")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [mask(text, [(x["start"], x["kind"], x["end"]) for x in spans]) if spans else text
                 for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def mask(text: str, spans: list[Span]) -> str:
    """Replace spans, sorted by start, by their kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
