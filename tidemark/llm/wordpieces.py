"""Count the word pieces of texts in linear time, without building the pieces.

A word is cut greedily: the longest vocabulary entry that starts it, then the
longest continuation entry, and so on.  An automaton over the vocabulary's trie
does this in one pass over the characters.  Where the next character leads
nowhere, the state's failure link names the state that remains once the longest
pieces are taken off the front, and the number of pieces taken is stored with it.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read

START, INSIDE = 0, 1


class PieceCounter:
    """Greedy word-piece counts for a vocabulary of word starts and continuations.

    An empty start stands for the bare word mark: a piece of its own, before a word that
    no other start fits.  With ``in_bytes``, a character outside the vocabulary counts as
    its UTF-8 bytes; without, a word that cannot be cut into entries is one unknown piece.
    """

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], in_bytes: bool = False, remember: int = 300_000):
        self.next: list[dict[str, int]] = [{}, {}]
        self.in_bytes = in_bytes
        starts, continuations = set(starts), set(continuations)
        # How many pieces each character makes that is no continuation itself.
        spelled = {c: len(c.encode()) for p in starts | continuations for c in p if c not in continuations} if in_bytes else {}
        entries = {}
        for root, pieces in ((START, starts), (INSIDE, continuations | spelled.keys())):
            for piece in pieces:
                state = root
                for char in piece:
                    if char not in self.next[state]:
                        self.next[state][char] = len(self.next)
                        self.next.append({})
                    state = self.next[state][char]
                if piece:
                    entries[state] = spelled.get(piece, 1) if root == INSIDE else 1
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if "" in starts or in_bytes:
            self.fail[START], self.popped[START] = INSIDE, 1 if "" in starts else len("▁".encode())
        waiting = deque((root, char, state) for root in (START, INSIDE) for char, state in self.next[root].items())
        while waiting:
            parent, char, state = waiting.popleft()
            if state in entries:
                self.fail[state], self.popped[state] = INSIDE, entries[state]
            else:
                rest, taken = self.fail[parent], self.popped[parent]
                while rest is not None and char not in self.next[rest]:
                    taken += self.popped[rest]
                    rest = self.fail[rest]
                if rest is not None:
                    self.fail[state], self.popped[state] = self.next[rest][char], taken
            waiting.extend((state, c, s) for c, s in self.next[state].items())
        self.remember = remember
        self.known: dict[str, int] = {}

    def pieces(self, word: str) -> int:
        """The number of pieces of one word; none for an empty one."""
        if not word:
            return 0
        state, count = START, 0
        for char in word:
            while char not in self.next[state]:
                if self.fail[state] is None:
                    break
                count += self.popped[state]
                state = self.fail[state]
            if char in self.next[state]:
                state = self.next[state][char]
            elif self.in_bytes:
                count += len(char.encode())
            else:
                return 1
        while state != INSIDE:
            if self.fail[state] is None:
                return 1
            count += self.popped[state]
            state = self.fail[state]
        return count

    def count(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text, cut at white space.  Counts of recent words are remembered."""
        if len(self.known) > self.remember:
            self.known.clear()
        known, total = self.known, 0
        words = text.split()
        for word in words:
            pieces = known.get(word)
            if pieces is None:
                pieces = known[word] = self.pieces(word)
            total += pieces
        return len(words), total


def read_vocabulary(path: str) -> tuple[list[str], list[str], bool]:
    """Word starts and continuations of a SentencePiece model file, and whether it has pieces for bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    in_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
    return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"], in_bytes


def count_pieces(
    docs: DataFrame, vocabulary: tuple, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_words`` and ``n_tokens`` of each document.

    ``vocabulary`` holds word starts, continuations and, if given, whether there are pieces for bytes.
    Null and empty texts have none of either.  Repeated rows each get their own
    result.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"id": batch["id"], "n_words": [w for w, _ in counts], "n_tokens": [t for _, t in counts]}
            )

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(counted, f"id {kind}, n_words bigint, n_tokens bigint")


def token_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and word pieces of every document.

    ``vocabulary_path`` is a SentencePiece model file; by default the 32,000-piece
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read(spark, root, "documents"), read_vocabulary(path)).withColumnRenamed("id", "doc_id")
