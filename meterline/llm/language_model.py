"""Score documents with a maximum-entropy language model over counted word pairs.

A distributed table counts every pair of neighbouring words, however many there
are. After a word seen n times, P(word | history) is (pairs + PRIOR * p) /
(n + PRIOR), where p comes from a class model that covers pairs never seen.

In the class model words are factored into classes by their last two bytes, so that a softmax
over few classes stands for one over the whole vocabulary: p =
P(class | history) * P(word | class). The class weights belong to hashed
features of the history: the last word, the last two, the word before the last
alone (a skip), and the classes of the last three. Every task runs gradient
steps over its part of the training documents, and the weights are averaged.
Word and pair counts come from all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import LOWER, Words, distinct, mix, text_blocks

#: Classes, of which the last is the end of a text and the one before it holds all rarer endings.
CLASSES = 32

#: Feature slots as a power of two, and the features of a history.
SLOT_POWER, FEATURES = 15, 4

#: Slots of the tables of frequent words and of frequent pairs, as a power of two; every task gets them.
#: Other words and pairs are counted in groups.
FREQUENT_POWER = 19

#: Tokens of a gradient step, and its size.
STEP_TOKENS, RATE = 8192, 0.3

#: Weight of the class model against the pairs counted after a word, in pairs.
PRIOR = 20.0

#: Groups in which tokens are counted, at least, and training tokens for each group beyond them.
LEAST_GROUPS, GROUP_TOKENS = 32, 1 << 22

#: Bytes and number of texts that are scored at once, unless one text is longer.
SCAN_BYTES, SCAN_TEXTS = 1 << 21, 1 << 15

#: Slots whose weights travel in one row while they are averaged, and those whose pair counts do.
_CHUNK, _COUNTS = 256, 1 << 14

#: A block's texts with their sums so far, or those of its tokens that one group counts.
_PACKED = pa.schema([("goal", pa.int32()), ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), *(
    (name, pa.binary()) for name in ("held_out", "n_tokens", "sums", "text", "pair", "prior",
                                     "rare_text", "rare_pair", "word", "known", "unknown"))])

#: A block's texts, or some of them by number, with sums: tokens known, base score and score.
_SUMS = pa.schema([_PACKED.field(name) for name in ("block", "doc_id", "held_out", "n_tokens", "text", "sums")])

_START, _FACTORS = np.uint64(0x2545F4914F6CDD1D), [np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def held_out() -> F.Column:
    """Whether a document is kept from training: its id's checksum leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of each whole text under the model and under plain word frequencies.

    ``docs`` needs ``doc_id`` and ``text``. Tokens are the words between white
    space, A-Z lower-cased, and one end per text. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the model). Words never seen count as one event, whose
    probability is learned from words seen once. Null and empty texts consist
    of their end. Without training texts every token is that event.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    training = docs.filter("not held_out").select("text")
    counts = (training.mapInArrow(_counted, "token long, ending int, n long").groupBy("token", "ending")
                      .agg(F.sum("n").alias("n")).checkpoint())
    model = _Vocabulary.of(counts, training.count())
    _train(training, model)
    # Tokens travel packed, once: those of a pair or rare word meet in one group, which counts and scores them.
    groups = max(LEAST_GROUPS, model.tokens // GROUP_TOKENS)
    return (docs.mapInArrow(lambda batches: model.scan(batches, groups), _ddl(_PACKED)).repartitionById(groups, "goal")
                .mapInArrow(model.score, _ddl(_SUMS)).groupBy("block")
                .applyInArrow(lambda block: model.finish(block), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                            "base_score double, score double"))


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _endings(words: Words) -> np.ndarray:
    """The last two bytes of each word as one number; a single byte stands alone."""
    last = LOWER[words.data[words.end - 1]].astype(np.int64)
    before = LOWER[words.data[np.maximum(words.end - 2, 0)]].astype(np.int64)
    return last + 256 * np.where(words.end - words.start > 1, before, 0)


def _before(values: np.ndarray, text: np.ndarray, start: np.uint64 | int | bool) -> np.ndarray:
    """The value of the token before each one, and ``start`` for the first of a text."""
    moved = np.roll(values, 1)
    moved[np.append(True, text[1:] != text[:-1])[: len(text)]] = start
    return moved


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _FACTORS[0] + token * _FACTORS[1])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token, ends included, its text and hash; and the places of the words among them."""
    n_texts = len(words.counts)
    text = np.repeat(np.arange(n_texts), words.counts + 1)
    place = np.arange(len(words.hashes)) + np.repeat(np.arange(n_texts), words.counts)
    token = np.full(len(text), _START)
    token[place] = words.hashes
    return text, token, place


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENT_POWER)).astype(np.int64)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value of an ordered array begins, and how often it occurs."""
    head = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    return head, np.diff(np.append(head, len(ordered)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words by their hash; then name likely frequent pairs, whose ending is -1.

    In each slot pairs vote: one that comes up adds to its votes or takes away
    from another's, and the one left at the end is named.
    """
    leader, votes = np.zeros(1 << FREQUENT_POWER, np.uint64), np.zeros(1 << FREQUENT_POWER, np.int64)
    for batch in text_blocks(batches):
        words = Words(batch.column("text"))
        text, token, _ = _tokens(words)
        pairs = np.sort(_pairs(_before(token, text, _START), token))
        head, n = _runs(pairs)
        pairs, slot = pairs[head], _slot(pairs[head])
        votes[slot] += np.where(leader[slot] == pairs, n, -n)
        lost = votes[slot] < 0
        leader[slot[lost]], votes[slot[lost]] = pairs[lost], n[lost]
        order = np.argsort(words.hashes)
        ordered = words.hashes[order]
        head, n = _runs(ordered)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ordered[head].view(np.int64)), pa.array(_endings(words)[order[head]].astype(np.int32)), pa.array(n)],
            ["token", "ending", "n"])
    named = np.flatnonzero(votes > 2)
    yield pa.RecordBatch.from_arrays(
        [pa.array(leader[named].view(np.int64)), pa.array(np.full(len(named), -1, np.int32)), pa.array(votes[named])],
        ["token", "ending", "n"])


class _Vocabulary:
    """What scoring tasks know of the training texts: class totals, frequent words and feature weights."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 << SLOT_POWER, CLASSES), np.float32)

    @classmethod
    def of(cls, counts: DataFrame, texts: int) -> _Vocabulary:
        self = cls()
        words, pairs = counts.filter("ending >= 0"), counts.filter("ending < 0")
        # Two bytes make 65,536 endings at most.
        endings = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"),
                                               F.count_if(F.col("n") == 1).alias("once")).toPandas()
        endings = endings.sort_values(["n", "ending"], ascending=[False, True])
        self.class_of = np.full(1 << 16, CLASSES - 2, np.uint8)
        own = endings["ending"].to_numpy()[: CLASSES - 2]
        self.class_of[own] = np.arange(len(own))
        classes = self.class_of[endings["ending"].to_numpy()]
        total = np.bincount(classes, endings["n"], CLASSES)
        once = np.bincount(classes, endings["once"], CLASSES)
        total[-1] = texts
        self.tokens = int(total.sum())
        self.log_total = float(np.log10(self.tokens + int(endings["words"].sum()) + (texts > 0) + 1))
        # The share of unseen words is that of words seen once; an end is always known.
        self.unknown = np.where(total > 0, (once + 0.5) / (total + 1), 1.0)
        self.unknown[-1] = 0.0 if texts else 1.0
        self.log_share = np.log10(np.maximum(1 - self.unknown, 1e-300)) - np.log10(np.maximum(total, 1))
        self.texts = texts
        self.words, self.counts = _most_frequent(words)
        # Votes choose the pairs; training counts them.
        self.frequent_pairs, _ = _most_frequent(pairs)
        self.pair_counts = np.zeros(1 << FREQUENT_POWER, np.int64)
        return self

    def tokens_of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token, ends included: its text, hash, class and feature slots."""
        text, token, place = _tokens(words)
        kind = np.full(len(text), CLASSES - 1, np.uint64)
        kind[place] = self.class_of[_endings(words)]
        first = words.bounds[:-1] + np.arange(len(words.counts))
        into = np.arange(len(text)) - first[text]

        def earlier(values: np.ndarray, steps: int, start: np.uint64) -> np.ndarray:
            moved = np.full(len(values), start)
            moved[steps:] = values[: max(len(values) - steps, 0)]
            moved[into < steps] = start
            return moved

        one, two = earlier(token, 1, _START), earlier(token, 2, _START)
        kinds = sum(earlier(kind, i, np.uint64(CLASSES - 1)) * np.uint64(CLASSES ** (i - 1)) for i in (1, 2, 3))
        a, b, c, d, e = _FACTORS
        slots = np.stack([one * a, one * b + two * c, two * d, (kinds + np.uint64(1)) * e]) >> np.uint64(64 - SLOT_POWER)
        return text, token, kind.astype(np.int64), slots.astype(np.int64)

    def class_shares(self, slots: np.ndarray) -> np.ndarray:
        """Probability of each class after each history."""
        score = self.weights.take(slots[0], axis=0)
        for slot in slots[1:]:
            score += self.weights.take(slot, axis=0)
        score -= score.max(axis=1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def scan(self, batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
        """Score the tokens whose word and pair are frequent; pack the others by the group that counts them.

        A block of texts gives a row with its sums so far, and one per group
        with its tokens there: pairs of a frequent word by the pair, others by the word.
        """
        task = TaskContext.get().partitionId() << 32
        parts = (batch.slice(i, SCAN_TEXTS) for batch in batches for i in range(0, batch.num_rows, SCAN_TEXTS))
        for number, batch in enumerate(text_blocks(parts, limit=SCAN_BYTES)):
            text, token, kind, slots = self.tokens_of(Words(batch.column("text")))
            own, unknown, unseen = np.zeros(len(text)), np.zeros(len(text)), self.unknown.astype(np.float32)
            for i in range(0, len(text), STEP_TOKENS):
                part = slice(i, i + STEP_TOKENS)
                shares = self.class_shares(slots[:, part])
                own[part] = shares[np.arange(len(shares)), kind[part]]
                unknown[part] = shares @ unseen
            known = np.log10(np.maximum(own, 1e-30)) + self.log_share[kind]
            unknown = np.log10(np.maximum(unknown, 1e-30))
            end, slot = kind == CLASSES - 1, _slot(token)
            count = np.where(end, self.texts, np.where(self.words[slot] == token, self.counts[slot], 0))
            sure = end | (count > 0)
            prior = 10.0 ** np.where(count > 0, known + np.log10(np.maximum(count, 1)), unknown)
            pair = _pairs(_before(token, text, _START), token)
            slot = _slot(pair)
            together = np.where(self.frequent_pairs[slot] == pair, self.pair_counts[slot], 0)
            whole = sure & (together > 0)
            # Each word is the history of the next token, and the start that of the first.
            score = np.where(whole, np.log10(together + PRIOR * prior), 0) - np.where(sure & ~end, np.log10(count + PRIOR), 0)
            sums = [np.bincount(text[sure], values[sure], batch.num_rows)
                    for values in (count > 0, np.log10(count + 1) - self.log_total, score)]
            sums[2] -= np.log10(self.texts + PRIOR)
            block = task + number
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            rows = [{"goal": block % groups, "block": block, "doc_id": batch.column("doc_id").to_pylist(), "held_out": held.tobytes(),
                     "n_tokens": np.bincount(text, minlength=batch.num_rows).tobytes(), "sums": np.stack(sums).tobytes()}]
            # The last bit tells texts kept from training, whose tokens are scored but not counted.
            code = (2 * text + held[text]).astype(np.uint16)
            left = np.flatnonzero(~whole)
            goal = (np.where(sure, pair, token)[left] % np.uint64(groups)).astype(np.int64)
            order = np.argsort(goal, kind="stable")
            left, goal = left[order], goal[order]
            for at, n in zip(*_runs(goal)):
                here = left[at : at + n]
                rare = here[~sure[here]]
                here = here[sure[here]]
                rows.append({"goal": int(goal[at]), "block": block, "text": code[here].tobytes(), "pair": pair[here].tobytes(),
                             "prior": prior[here].astype(np.float32).tobytes(),
                             "rare_text": code[rare].tobytes(), "rare_pair": pair[rare].tobytes(),
                             "word": token[rare].tobytes(), "known": known[rare].astype(np.float32).tobytes(),
                             "unknown": unknown[rare].astype(np.float32).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _PACKED)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the tokens of a group in training texts, and add up their scores by text; pass on the rows of blocks."""
        names = {"text": np.uint16, "pair": np.uint64, "prior": np.float32, "rare_text": np.uint16, "rare_pair": np.uint64,
                 "word": np.uint64, "known": np.float32, "unknown": np.float32}
        blocks, parts = [], {name: [np.zeros(0, kind)] for name, kind in names.items()}
        for batch in batches:
            packed = np.array(batch.column("text").is_valid())
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in _SUMS.names], schema=_SUMS).filter(pa.array(~packed))
            batch = batch.filter(pa.array(packed))
            blocks += batch.column("block").to_pylist()
            for name, kind in names.items():
                parts[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
        if not blocks:
            return
        bounds = np.cumsum([[len(x) for x in parts[name]] for name in ("text", "rare_text")], axis=1)
        x = {name: np.concatenate(parts.pop(name)) for name in names}
        score = np.log10(_trained(x["pair"], x["text"]) + PRIOR * x["prior"])
        n = _trained(x["word"], x["rare_text"])
        prior = 10.0 ** np.where(n > 0, x["known"] + np.log10(np.maximum(n, 1)), x["unknown"])
        rare = np.stack([n > 0, np.log10(n + 1) - self.log_total,
                         np.log10(_trained(x["rare_pair"], x["rare_text"]) + PRIOR * prior) - np.log10(n + PRIOR)])
        for i, block in enumerate(blocks):
            here, there = (slice(*b[i : i + 2]) for b in bounds)
            text, rare_text = x["text"][here] >> 1, x["rare_text"][there] >> 1
            sums = np.stack([np.bincount(rare_text, values, SCAN_TEXTS) for values in rare[:, there]], dtype=float)
            sums[2] += np.bincount(text, score[here], SCAN_TEXTS)
            texts = distinct(np.append(text, rare_text))
            yield pa.RecordBatch.from_pylist([{"block": block, "text": texts.tobytes(), "sums": sums[:, texts].tobytes()}], _SUMS)

    def finish(self, block: pa.Table) -> pa.Table:
        """Add the sums of all groups to those of a block's texts."""
        for row in block.filter(block["text"].is_null()).to_pylist():
            doc_id, held, n_tokens = row["doc_id"], np.frombuffer(row["held_out"], bool), np.frombuffer(row["n_tokens"], np.int64)
            sums = np.frombuffer(row["sums"]).reshape(3, -1).copy()
        for row in block.filter(block["text"].is_valid()).select(["text", "sums"]).to_pylist():
            sums[:, np.frombuffer(row["text"], np.uint16)] += np.frombuffer(row["sums"]).reshape(3, -1)
        return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "held_out": held, "n_tokens": n_tokens,
                         "n_known": np.rint(sums[0]).astype(np.int64), "train_tokens": np.full(len(held), self.tokens),
                         "base_score": sums[1], "score": sums[2]})

    def fit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gradient steps over one part of the texts; yields its weights times the uses of their slots, and its frequent pairs."""
        uses, squares = np.zeros(1 << SLOT_POWER, np.float32), np.full(1 << SLOT_POWER, 1e-3, np.float32)
        for batch in text_blocks(batches):
            text, token, kind, slots = self.tokens_of(Words(batch.column("text")))
            pair = _pairs(_before(token, text, _START), token)
            slot = _slot(pair)
            self.pair_counts += np.bincount(slot[self.frequent_pairs[slot] == pair], minlength=len(self.pair_counts))
            for i in range(0, len(kind), STEP_TOKENS):
                part, aim = slots[:, i : i + STEP_TOKENS], kind[i : i + STEP_TOKENS]
                error = self.class_shares(part)
                error[np.arange(len(aim)), aim] -= 1
                size = np.einsum("ij,ij->i", error, error)
                for slot in part:
                    order = np.argsort(slot.astype(np.uint16), kind="stable")
                    ordered = slot[order]
                    head, n = _runs(ordered)
                    used = ordered[head]
                    squares[used] += np.add.reduceat(size[order], head)
                    uses[used] += n
                    # As complex numbers the errors of two classes are added at once.
                    errors = np.add.reduceat(error.take(order, axis=0).view(np.complex64), head).view(np.float32)
                    errors *= (RATE / np.sqrt(squares[used]))[:, None]
                    self.weights[used] = self.weights.take(used, axis=0) - errors
        chunks = distinct(np.flatnonzero(uses) // _CHUNK)
        table = np.column_stack([self.weights * uses[:, None], uses]).reshape(-1, _CHUNK * (CLASSES + 1))
        yield _chunk_rows(chunks, table[chunks])
        # Chunks below 0 are counts, which stay whole numbers.
        counts = self.pair_counts.reshape(-1, _COUNTS)
        yield _chunk_rows(-1 - np.arange(len(counts)), counts)


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot the most frequent token whose hash falls there, and its count."""
    slot = F.shiftrightunsigned("token", 64 - FREQUENT_POWER).cast("int")
    top = (counts.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "token")).alias("top"))
                 .select("slot", "top.*").toArrow())
    tokens, n = np.zeros(1 << FREQUENT_POWER, np.uint64), np.zeros(1 << FREQUENT_POWER, np.int64)
    at = top["slot"].to_numpy()
    tokens[at], n[at] = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    return tokens, n


def _trained(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each token occurs among those of training texts."""
    order = np.argsort(tokens)
    head, n = _runs(tokens[order])
    counts = np.zeros(len(tokens), np.int64)
    if len(tokens):
        counts[order] = np.repeat(np.add.reduceat((text[order] & 1) == 0, head, dtype=np.int64), n)
    return counts


def _numbers(chunk: int, row: bytes) -> np.ndarray:
    return np.frombuffer(row, np.float32 if chunk >= 0 else np.int64)


def _chunk_rows(chunks: np.ndarray, table: np.ndarray | list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(chunks.astype(np.int32)), pa.array([x.astype(np.float32 if i >= 0 else np.int64).tobytes() for i, x in zip(chunks, table)], pa.binary())],
        ["chunk", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the rows of each chunk as they stream by."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, row in zip(batch.column("chunk").to_pylist(), batch.column("sums").to_pylist()):
            sums[chunk] = sums.get(chunk, 0) + _numbers(chunk, row).astype(float if chunk >= 0 else np.int64)
    if sums:
        yield _chunk_rows(np.array(list(sums)), list(sums.values()))


def _train(training: DataFrame, model: _Vocabulary) -> None:
    """Average the weights that the tasks arrive at, each slot by its uses, and add up their frequent pairs."""
    sums = (training.mapInArrow(model.fit, "chunk int, sums binary").repartition("chunk")
                    .mapInArrow(_add_up, "chunk int, sums binary").toArrow())
    table = np.zeros(((1 << SLOT_POWER) // _CHUNK, _CHUNK * (CLASSES + 1)), np.float32)
    counts = model.pair_counts.reshape(-1, _COUNTS)
    for chunk, row in zip(sums["chunk"].to_pylist(), sums["sums"].to_pylist()):
        (table if chunk >= 0 else counts)[chunk if chunk >= 0 else -1 - chunk] = _numbers(chunk, row)
    table = table.reshape(-1, CLASSES + 1)
    model.weights = table[:, :-1] / np.maximum(table[:, -1:], 1)
