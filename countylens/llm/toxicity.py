"""Toxicity scores from a learned lexicon that also finds misspelled terms.

Terms are learned from labelled documents: word stems that many toxic and
hardly any clean documents hold. They form a trie. Intersecting it with the
Levenshtein automaton of one edit gives a single deterministic automaton that
reads every word of a text, one character of all words at a time.

A found term counts for less where its surroundings show that it is quoted or
reported. The score of a document is the share of toxic documents, among the
labelled ones, with the same kind of evidence.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.session import materialise

#: Labelled documents that a model is fitted on, at most; those with the lowest hash of their id.
SAMPLE_DOCUMENTS = 10_000
#: A term is in at least this share of the toxic documents, and in no fewer than this number.
TERM_SHARE, TERM_DOCUMENTS = 0.02, 5
#: A stem is this many times as common in toxic documents as in clean ones, or more.
TERM_ODDS = 30.0
STEM_LENGTHS = range(4, 13)
#: Terms of this length or more are also found with one edit.
FUZZY_LENGTH = 5
#: Characters on either side of a term that decide whether it is quoted.
CONTEXT = 40

QUOTE_MARKS = "\"“”„«»‘’"
#: Words that report another's speech.
REPORTING = ("said", "says", "called", "calling", "quote", "quoted", "wrote", "term", "word", "insult", "slur")

KINDS = ("none", "quoted", "misspelled", "plain")
#: Toxic and clean documents that each kind of evidence starts with before any are counted.
PRIOR = {"none": (0.5, 9.5), "quoted": (1.0, 4.0), "misspelled": (3.0, 1.0), "plain": (9.0, 1.0)}

_CHARACTERS = sys.maxunicode + 1
_IS_WORD = np.fromiter((chr(c).isalnum() for c in range(_CHARACTERS)), dtype=bool, count=_CHARACTERS)


class TermAutomaton:
    """Deterministic automaton of a set of terms, each with up to one edit where it is long enough."""

    def __init__(self, terms: dict[str, bool]):
        """terms: whether each is also to be found misspelled."""
        children: list[dict[str, int]] = [{}]
        ends: dict[int, str] = {}
        fuzzy = [any(terms.values())]
        for term, edits in sorted(terms.items()):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][letter]
                fuzzy[node] |= edits
            ends[node] = term
        self.terms = sorted(terms)
        letters = sorted(set("".join(terms)))
        self._classes = np.zeros(_CHARACTERS, dtype=np.int32)
        self._classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)

        def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the places reached by leaving out a letter of the term."""
            skipped = {(child, 1) for node, edits in places if not edits for child in children[node].values() if fuzzy[child]}
            return frozenset(places | skipped)

        def step(places: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            after = set()
            for node, edits in places:
                if letter in children[node]:
                    after.add((children[node][letter], edits))
                if not edits:
                    after.add((node, 1))
                    after |= {(child, 1) for child in children[node].values()}
            return closed({(node, edits) for node, edits in after if not edits or fuzzy[node]})

        index = {term: i for i, term in enumerate(self.terms)}
        numbers = {frozenset(): 0, closed({(0, 0)}): 1}
        table, waiting = [], list(numbers)
        while waiting:
            places = waiting.pop(0)
            row = []
            for letter in [None, *letters]:
                after = step(places, letter)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                row.append(numbers[after])
            table.append(row)
        self._next = np.array(table, dtype=np.int32)
        #: By state: the term just spelled exactly, and the one whose misspelling would end here; -1 for none.
        self._exact = np.full(len(numbers), -1)
        self._misspelled = np.full(len(numbers), -1)
        for places, state in numbers.items():
            for node, edits in places:
                if node in ends and (not edits or terms[ends[node]]):
                    (self._misspelled if edits else self._exact)[state] = index[ends[node]]

    def find(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words that begin with a term, or are one misspelled: where they start, the term, whether misspelled."""
        inside = np.concatenate([[False], _IS_WORD[characters], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        letters = self._classes[characters]
        state = np.ones(len(starts), dtype=np.int32)
        term = np.full(len(starts), -1)
        going, depth = np.arange(len(starts)), 0
        while len(going):
            state[going] = self._next[state[going], letters[starts[going] + depth]]
            term[going] = self._exact[state[going]]
            depth += 1
            going = going[(state[going] > 0) & (term[going] < 0) & (starts[going] + depth < ends[going])]
        misspelled = (term < 0) & (self._misspelled[state] >= 0)
        term[misspelled] = self._misspelled[state[misspelled]]
        found = np.flatnonzero(term >= 0)
        return starts[found], term[found], misspelled[found]


@dataclass
class ToxicityModel:
    """Terms (whether each is also found misspelled) and the toxic share for each kind of evidence."""

    terms: dict[str, bool]
    shares: dict[str, float]


def is_quoted(text: str, start: int, length: int) -> bool:
    """Whether the term at a place stands between quotation marks or after a reporting word."""
    before, after = text[max(0, start - CONTEXT) : start], text[start + length : start + length + CONTEXT]
    marked = any(mark in before for mark in QUOTE_MARKS) and any(mark in after for mark in QUOTE_MARKS)
    return marked or not set(REPORTING).isdisjoint(before.replace(",", " ").replace(":", " ").split())


def _evidence(automaton: TermAutomaton, texts: list[str | None]) -> list[Counter]:
    """For each text, how often each (kind, term) was found."""
    out = [Counter() for _ in texts]
    lowered = [(text or "").lower() for text in texts]
    first = 0
    while first < len(lowered):
        last, size = first, 0
        while last < len(lowered) and (last == first or size < 1 << 18):
            size += len(lowered[last]) + 1
            last += 1
        joined = "\n".join(lowered[first:last])
        row_ends = np.cumsum([len(text) + 1 for text in lowered[first:last]])
        starts, terms, misspelled = automaton.find(np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32))
        for start, term, wrong in zip(starts.tolist(), terms.tolist(), misspelled.tolist()):
            row = int(np.searchsorted(row_ends, start, side="right"))
            text = lowered[first + row]
            place = start - int(row_ends[row] - len(text) - 1)
            name = automaton.terms[term]
            kind = "quoted" if is_quoted(text, place, len(name)) else "misspelled" if wrong else "plain"
            out[first + row][kind, name] += 1
        first = last
    return out


def _strongest(found: Counter) -> str:
    return max((kind for kind, _ in found), key=KINDS.index, default="none")


def _learn_terms(sample: DataFrame) -> dict[str, bool]:
    """Stems of the toxic documents of a sample (text, toxic) that clean ones lack."""
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(TERM_DOCUMENTS, TERM_SHARE * toxic)

    def stems(rows: DataFrame, wanted: set[str] | None = None) -> dict[str, int]:
        """Documents that hold each stem."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held: Counter = Counter()
                for text in batch.column("text").to_pylist():
                    words = {"".join(filter(str.isalnum, word)) for word in (text or "").lower().split()}
                    own = {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}
                    held.update(own if wanted is None else own & wanted)
                yield pa.RecordBatch.from_pydict({"stem": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

        counts = rows.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
        return {row["stem"]: row["n"] for row in counts.filter(F.col("n") >= (least if wanted is None else 1)).collect()}

    in_toxic = stems(sample.filter("toxic = 1"))
    in_clean = stems(sample.filter("toxic = 0"), set(in_toxic)) if in_toxic else {}
    good = {s for s, n in in_toxic.items() if (n + 0.5) / (toxic + 1) >= TERM_ODDS * (in_clean.get(s, 0) + 0.5) / (clean + 1)}
    terms = {}
    for stem in good:
        if stem[:-1] in good:
            continue
        longer = [s for s in good if s.startswith(stem) and in_toxic[s] >= 0.9 * in_toxic[stem]]
        terms[max(longer, key=len)] = True
    return {term: len(term) >= FUZZY_LENGTH for term in terms}


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn terms and toxic shares from labelled documents.

    ``labels`` has the id and ``toxic`` (0 or 1; others are left out). ``training`` is a condition
    on labels that keeps rows for fitting. Of these, the SAMPLE_DOCUMENTS with the lowest hash of
    their id are read. Without toxic documents there are no terms, and all texts score alike.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
    usable = usable if training is None else usable.filter(training)
    picked = usable.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("id"), "id", "toxic").limit(SAMPLE_DOCUMENTS)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(picked), "id").select("text", "toxic")
    sample = materialise(sample)

    def evidence(terms: dict[str, bool]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = TermAutomaton(terms)
            for batch in batches:
                found = _evidence(automaton, batch.column("text").to_pylist())
                wrong = [sorted({name for kind, name in x if kind == "misspelled"}) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.array(map(_strongest, found), pa.string()), pa.array(wrong, pa.list_(pa.string()))],
                    names=["toxic", "kind", "misspelled"],
                )

        return sample.mapInArrow(find, "toxic int, kind string, misspelled array<string>")

    terms = _learn_terms(sample)
    noisy = evidence(terms).select("toxic", F.explode("misspelled").alias("term")).groupBy("term")
    noisy = noisy.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).filter("n - toxic > 1 and toxic < n * 0.5")
    terms |= {row["term"]: False for row in noisy.collect()}
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for row in evidence(terms).groupBy("kind", "toxic").count().collect():
        counts[row["kind"]][1 - row["toxic"]] += row["count"]
    shares = {}
    for kind in KINDS:
        bad, good = (counts[kind][i] + PRIOR[kind][i] for i in (0, 1))
        shares[kind] = bad / (bad + good)
    return ToxicityModel(terms, shares)


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Score of each text from 0 to 1, higher for one more likely toxic.

    Further terms of the strongest kind raise the score within its half of the scale. A null or
    empty text scores as one without any term.
    """
    terms, shares = model.terms, model.shares

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton, out = TermAutomaton(terms), []
        for found in _evidence(automaton, texts.to_pylist()):
            kind = _strongest(found)
            share = shares[kind]
            more = sum(n for (k, _), n in found.items() if k == kind) - 1
            top = 1.0 if share >= 0.5 else 0.5
            out.append(share + 0.5 * (top - share) * (1 - 0.7**more) if more > 0 else share)
        return pa.array(out, pa.float64())

    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    return documents.filter(toxicity_score(model, F.col(text_column)) < 0.5)
