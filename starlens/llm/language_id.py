"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over labelled text. A document
is cut greedily into the longest phrases that occur in that text; the fewer
phrases it takes, the better the text explains the document. With ``c``
phrases over ``n`` letters and a training text of length ``m``, the cost is
``c * log2(m) / n`` bits per letter, and the language with the lowest cost wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrow_rows import map_texts

UNDETERMINED = "und"
PIECE = 256
DENSE_CELLS = 1 << 26


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts in a row as integers, and each text's length."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.fromiter(map(len, texts), np.int64, len(texts))


class Alphabet:
    """Maps characters to small codes: 0 for anything that is no letter, 1 for
    letters outside the training texts, and a code of its own from 2 on for each known letter."""

    def __init__(self, letters: str):
        self.letters = letters
        self.size = len(letters) + 2
        codes = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.min_scalar_type(self.size), 0x110000)
        codes[[ord(c) for c in letters]] = np.arange(len(letters)) + 2
        self.codes = codes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the lower-cased texts, runs of other characters as one 0, and
        the index of the text each code comes from."""
        points, lengths = code_points([t.lower() for t in texts])
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        codes = self.codes[points]
        gap = codes == 0
        again = np.zeros(len(codes), bool)
        again[1:] = gap[1:] & gap[:-1] & (owner[1:] == owner[:-1])
        return codes[~again], owner[~again]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``;
    state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
        last = new
    return moves


@dataclass
class Moves:
    """The next state by state * alphabet size + code, or -1.

    ``cells`` holds every such number while there is room for that. Scripts with thousands of letters
    have mostly empty rows; then ``keys`` lists the moves there are, in order, and ``cells`` where they lead.
    """

    cells: np.ndarray
    keys: np.ndarray | None

    @classmethod
    def of(cls, keys: np.ndarray, to: np.ndarray, size: int) -> Moves:
        if size <= DENSE_CELLS:
            cells = np.full(size, -1, np.int32)
            cells[keys] = to
            return cls(cells, None)
        order = np.argsort(keys)
        return cls(to[order], keys[order])

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        if self.keys is None:
            return self.cells[wanted]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.cells[at], -1)


@dataclass
class CrossParser:
    """The automata of all languages with their moves in one table."""

    languages: list[str]
    letters: str
    table: Moves
    roots: np.ndarray      # start state of each language
    bits: np.ndarray       # log2 of each language's training length

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> CrossParser:
        """``samples`` holds texts by language; languages without a letter are left out."""
        seen = {c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()}
        alphabet = Alphabet("".join(sorted(seen)))
        keys, targets, roots, bits, languages, offset = [], [], [], [], [], 0
        for lang in sorted(samples):
            codes = alphabet.encode(samples[lang])[0]
            if not codes.any():
                continue
            moves = suffix_automaton(codes.tolist())
            for state, row in enumerate(moves, offset):
                keys += [state * alphabet.size + code for code in row]
                targets += [to + offset for to in row.values()]
            roots.append(offset)
            bits.append(np.log2(len(codes) + 1))
            languages.append(lang)
            offset += len(moves)
        table = Moves.of(np.array(keys, np.int64), np.array(targets, np.int32), offset * alphabet.size)
        return cls(languages, alphabet.letters, table, np.array(roots, np.int32), np.array(bits))

    def costs(self, alphabet: Alphabet, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter by text and language, and which texts have a letter.

        Texts are parsed in pieces of 256 letters side by side; a phrase
        ends at the end of a piece, for every language alike."""
        codes, owner = alphabet.encode(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        starts = np.concatenate([np.arange(a, a + n, PIECE) for a, n in
                                 zip(np.cumsum(sizes) - sizes, sizes)] or [np.zeros(0, np.int64)])
        starts = starts.astype(np.int64)
        ends = np.minimum(starts + PIECE, np.cumsum(sizes)[owner[starts]]) if len(starts) else starts
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        width = ends - starts
        state = np.repeat(self.roots[:, None], len(starts), 1)
        phrases = np.ones(state.shape, np.int32)
        live = len(starts)
        for step in range(int(width[0]) if len(width) else 0):
            while live and width[live - 1] <= step:
                live -= 1
            code = codes[starts[:live] + step].astype(np.int64)
            there = self.table[state[:, :live].astype(np.int64) * alphabet.size + code]
            broken = there < 0
            phrases[:, :live] += broken
            fresh = self.table[self.roots[:, None].astype(np.int64) * alphabet.size + code]
            state[:, :live] = np.where(broken, np.where(fresh < 0, self.roots[:, None], fresh), there)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner[starts], phrases[k], len(texts)) if len(starts) else 0
        lettered = np.bincount(owner, codes > 0, len(texts)) > 0
        return total * self.bits / np.maximum(sizes, 1)[:, None], lettered


def sample_texts(labelled: DataFrame, id_col: str, text_col: str, lang_col: str,
                 chars_per_language: int, docs_per_language: int) -> dict[str, list[str]]:
    """A bounded training sample: hashed ids are dealt to ``docs_per_language``
    slots per language, and the text with the smallest hash of each slot gives
    ``chars_per_language / docs_per_language`` characters in a row, from a hashed place, so that
    headers which many texts share are not learnt for the language. A repeated id gives one text."""
    share = max(1, chars_per_language // docs_per_language)
    places_left = F.greatest(F.length(text_col) - share, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit("start"), id_col), places_left) + 1).cast("int")
    rows = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place"),
                    F.substring(text_col, start, F.lit(share)).alias("part")))
    firsts = rows.groupBy("lang", F.pmod("place", F.lit(docs_per_language))).agg(F.min("place").alias("place"))
    places = sorted({r["place"] for r in firsts.select("place").collect()})
    samples: dict[str, list[str]] = {}
    one_each = rows.where(F.col("place").isin(places)).groupBy("lang", "place").agg(F.min("part").alias("part"))
    for r in one_each.orderBy("lang", "place").collect() if places else []:
        samples.setdefault(r["lang"], []).append(r["part"])
    return samples


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       keep: tuple[str, ...] = ("doc_id",), chars_per_language: int = 40_000,
                       docs_per_language: int = 100) -> DataFrame:
    """``keep`` columns of every row of ``docs``, with ``lang_pred`` and ``score``.

    The automata are fitted on a sample of ``labelled`` bounded by the last
    two parameters; whole texts are classified. ``score`` is how much cheaper
    the winner is than the next language (0: a tie, which goes to the
    first language by name; 1 with only one language). Texts that are null or
    without a letter, and all texts when nothing is labelled, get ``und`` and 0.
    """
    parser = CrossParser.fit(sample_texts(labelled, id_col, text_col, lang_col,
                                          chars_per_language, docs_per_language))
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def make():
        model = shared.value
        alphabet = Alphabet(model.letters)

        def label(texts: pa.Array) -> dict:
            costs, lettered = model.costs(alphabet, [t or "" for t in texts.to_pylist()])
            if not model.languages:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
            best = costs.argmin(1)
            low = np.partition(np.pad(costs, ((0, 0), (0, 1)), constant_values=np.inf), 1)[:, :2]
            score = np.where(lettered, 1 - low[:, 0] / np.maximum(low[:, 1], 1e-12), 0.0)
            return {"lang_pred": [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                    "score": score}

        return label

    return map_texts(docs, list(keep), text_col, "lang_pred string, score double", make)
