"""URL allowlist and blocklist filtering, with a single bit-parallel automaton for all rules.

Every rule is a glob over the canonical URL. Each position of each glob is one bit, and all bits are packed into as
many 64-bit words as they need. One shift, two masks and an OR then advance all rules by one byte, with no
backtracking for any combination of wildcards.

Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002, on Shift-And with repeatable characters.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from termloom.llm.corpus import map_texts
from termloom.llm.texts import Texts

ALLOW, BLOCK = "allow", "block"

# The masks take 64 bytes per position, so this caps the masks sent to each task at 64 MB.
MAX_POSITIONS = 1 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_STATE_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any number of characters and ``?`` matches one. Hosts are ASCII case-insensitive;
    paths are case-sensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or "/" in self.host:
            raise ValueError(
                f"A rule must allow or block, and its host cannot hold a slash: {self!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


# Hostname keywords that indicate advertising, gambling, adult and spam sites, and paths with no prose content.
BLOCKLIST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)
BLOCKLIST_PATHS = ("*/cgi-bin/", "*/checkout/", "*/wp-admin/", "*/wp-login.php")

# Keywords match only between dots or hyphens, so "roads.example" and "adulthood.example" are not blocked.
BLOCKLIST_RULES = (
    *(
        UrlRule(BLOCK, template.format(word))
        for word in BLOCKLIST_WORDS
        for template in ("{}.*", "{}-*", "*-{}.*", "*-{}-*")
    ),
    *(UrlRule(BLOCK, "*", path) for path in BLOCKLIST_PATHS),
)


class GlobAutomaton:
    """Finds the first rule that matches a canonical URL of the form ``.`` + host + ``/`` + path."""

    def __init__(self, rules: Sequence[UrlRule]):
        globs = [
            (b"*." + rule.host.encode().lower(), b"/" + rule.path.encode() + b"*")
            for rule in rules
        ]
        n_bits = sum(len(host) + len(path) for host, path in globs)
        if n_bits > MAX_POSITIONS:
            raise ValueError(
                f"The rules have {n_bits} characters; one automaton takes {MAX_POSITIONS}"
            )
        n_words = n_bits // 64 + 1
        # Transition masks per input byte: positions entered from the previous one, and positions with a self-loop.
        self.enters, self.stays = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.final = np.zeros((2, n_words), np.uint64)
        self.rule_at = np.zeros(64 * n_words, np.int32)

        any_byte = np.ones(256, bool)
        host_byte = np.arange(256) != ord("/")
        utf8_continuation = np.arange(256) >> 6 == 2
        bit = 0
        for rule_no, parts in enumerate(globs, 1):
            _set_bit(self.initial, ..., bit)
            for part, wildcard_mask in zip(parts, (host_byte, any_byte)):
                for byte in part:
                    if byte == ord("*"):
                        _set_bit(self.stays, wildcard_mask, bit)
                        continue
                    bit += 1
                    if byte == ord("?"):
                        _set_bit(self.enters, wildcard_mask & ~utf8_continuation, bit)
                        _set_bit(self.stays, utf8_continuation, bit)
                    else:
                        _set_bit(self.enters, byte, bit)
            _set_bit(self.final, ..., bit)
            self.rule_at[bit] = rule_no
            bit += 1

    def first_fits(self, urls: Texts) -> np.ndarray:
        """Return the 1-based index of the first matching rule for each URL, or 0 if none matches."""
        data = np.frombuffer(urls.data, np.uint8)
        lengths = np.diff(urls.bounds)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(urls), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.initial))
        for start in range(0, len(urls), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run(data, urls.bounds[rows], lengths[rows]) & self.final
            word_index = np.argmax(accepted != 0, axis=1)
            word = accepted[np.arange(len(rows)), word_index]
            lowest_bit = np.bitwise_count(word ^ (word - np.uint64(1))) - 1
            matches[rows] = np.where(
                word != 0, self.rule_at[64 * word_index + lowest_bit], 0
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over a batch of URLs, sorted longest first, and return their final states."""
        states = np.tile(self.initial, (len(starts), 1))
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths[0])
        )
        for offset, n_rows in enumerate(active_counts):
            state = states[:n_rows]
            byte = data[starts[:n_rows] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self.enters[byte]) | (state & self.stays[byte])
        return states


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    patterns: Sequence[UrlRule] = BLOCKLIST_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each (page_id, url) row without a shuffle. Return page_id, host, path, rule, verdict and pattern.

    The longest matching entry in ``rules`` sets the verdict, falling back to the longest match in the generic
    ``patterns`` and then to ``default``. Ties on length go to blocking rules, then to the first in code point order.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path from
    there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Rows are classified independently,
    so null or duplicate ids pass through, other columns are ignored and empty input gives no rows.
    """

    def precedence(rule: UrlRule) -> tuple:
        return -len(str(rule)), rule.verdict != BLOCK, str(rule)

    rules, patterns = sorted(rules, key=precedence), sorted(patterns, key=precedence)
    automaton = GlobAutomaton(rules + patterns)
    outcomes = pa.array(
        [
            (None, default, None),
            *((str(rule), rule.verdict, None) for rule in rules),
            *((None, pattern.verdict, str(pattern)) for pattern in patterns),
        ],
        pa.struct([(field, pa.string()) for field in ("rule", "verdict", "pattern")]),
    )

    def classify_batch(urls: Texts) -> pa.Array:
        return outcomes.take(automaton.first_fits(urls))

    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    canonical_url = concat(lit("."), "host", lit("/"), "path").cast("binary")
    return (
        pages.select(
            "page_id",
            host.alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn(
            "outcome",
            map_texts(
                classify_batch,
                "rule string, verdict string, pattern string",
                canonical_url,
            ),
        )
        .select("page_id", "host", "path", "outcome.*")
    )
