"""Count the tokens a unigram tokenizer would produce without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. The Viterbi algorithm then tracks only
the best score and that path's token count at each position, so no lattice or backtracking is needed. Pieces never
span words, so each task caches counts per distinct word.
"""

import math
import re
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor

from termloom.llm.corpus import text_bytes
from termloom.llm.texts import iter_text_blocks

MAX_MODEL_BYTES = 64 << 20

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_REMEMBERED_WORDS = 600_000
_REMEMBERED_LENGTH = 32


class UnigramCounter(dict[str, int]):
    """Count tokens using a SentencePiece model's pieces and scores. The mapping caches token counts by word."""

    def __init__(self, model: bytes):
        super().__init__()
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._byte_fallback = any(map(processor.is_byte, ids))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._splits_at_spaces = SPACE in scores and all(
            SPACE not in piece.lstrip(SPACE) for piece in scores
        )
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text`` after applying the model's normalization."""
        normalized = self._model.normalize(text)
        return sum(
            map(
                self.__getitem__,
                (
                    _WORD_PATTERN.findall(normalized)
                    if self._splits_at_spaces
                    else [normalized]
                ),
            )
        )

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation of ``word``.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces a path.
        This reproduces the tokenizer's tie-breaking: on equal scores, the path whose last piece starts first wins.
        """
        matches = self._pieces.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=itemgetter(0)
            )
        # Entry i describes the best path that ends with character i; entry -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = -2
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = last_unknown != end - 1
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[len(word) - 1]

    def _unknown_matches(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each out-of-vocabulary character.

        With byte fallback, each byte counts as one token. Otherwise the count is the sentinel 0, and consecutive
        unknown characters collapse into one token.
        """
        for index, character in enumerate(word):
            if character not in self._alphabet:
                yield index, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each document, without a shuffle.

    ``model_path`` points to a SentencePiece model, which is read once and broadcast. Counts use the unigram algorithm
    on the model's pieces, with scores summed in double precision, and exclude BOS and EOS tokens. For a BPE model,
    the count reflects a unigram segmentation of its vocabulary rather than its merge rules.

    Null or empty text has 0 tokens. Each row is counted independently without truncation, so null or duplicate ids
    pass through. Other columns are ignored, and empty input returns no rows.
    """
    if Path(model_path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large for a tokenizer model")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for batch in batches:
            counter = (
                UnigramCounter(broadcast_model.value) if counter is None else counter
            )
            texts = (text for _, block in iter_text_blocks(batch) for text in block)
            yield pa.array(
                [counter.count(text.decode(errors="replace")) for text in texts],
                pa.int64(),
            )

    return docs.select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        arrow_udf(count_batch_tokens, "long")(text_bytes()).alias("n_tokens"),
    )
