"""Detect secrets using regex patterns and a compression-based novelty score.

Identifiers, words and placeholders share substrings with their context or with code in general, while generated
keys do not. Each candidate string in a sensitive context is appended to its surrounding text and compressed with
Zstandard, using a dictionary of identifiers. Its *novelty* is the number of compressed bytes it adds per character.
High-novelty strings are reported as ``novel``, in addition to the three base kinds:

==========  ===================================================================================
``assign``  a value of 8 or more characters assigned to a password, secret, token or API key
``access``  a cloud access key id of 16 or more characters
``hex``     a run of 32 or more lowercase hexadecimal digits
==========  ===================================================================================

Each row's text is scanned independently and in full. Null or empty text has no findings. No text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.llm.batches import sanitize_text
from freguesia.llm.spans import Span, SpanFinder, covered_by, scan_matching_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
MIN_NOVELTY = 0.72
DICTIONARY_SIZE = 2_000

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# A sensitive context is a keyword shortly before the candidate on the same line, the userinfo part of a URL,
# a well-known token prefix, or a PEM private key block.
_SENSITIVE_WORDS = (
    "key|secret|token|pass|pwd|auth|bearer|credential|signature|session|cookie|salt"
)
_TOKEN_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|AIza|eyJ"
_SENSITIVE_BEFORE = re.compile(
    rf"(?:{_SENSITIVE_WORDS})[^\n]{{0,32}}\Z|://[^\s/:@]*:\Z", re.I | re.A
)
_SENSITIVE_START = re.compile(_TOKEN_PREFIXES)
_PRIVATE_KEY = re.compile(r"PRIVATE KEY-----[A-Za-z0-9+/=\s]+")
_CANDIDATE = re.compile(
    r"""(?<=["'])[!#-&(-~]{12,}+(?=["'])|[A-Za-z0-9+/_~][A-Za-z0-9+/_~.-]{14,}[A-Za-z0-9+/_~-]={0,2}"""
)
_NUMBER_OR_TIMESTAMP = re.compile(r"[0-9TZ:.,/+-]+")
_PREFILTER_PATTERN = (
    rf"(?i:{_SENSITIVE_WORDS})|://|{_TOKEN_PREFIXES}|AKIA|[0-9a-f]{{32}}"
)
_LOOKBEHIND_CHARS = 64

# Words that are common in identifiers and placeholders.
_CODE_WORDS = """
    access account address admin algorithm api application authentication authorization backend bearer bucket
    buffer builder cache callback certificate change client cloud cluster config configuration connection
    content context controller cookie create credentials current custom data database decode default delete
    deploy development directory document domain dummy encode encrypted encryption endpoint environment error
    example expiration expires external factory field file filter format from function generate generator get
    global handler hash header here host http identifier identity index initial insert instance interface
    internal invalid json key length load local location login manager master message method middleware
    missing model module name number object options parameter password path placeholder please policy
    primary private process production project property provider public random read refresh replace request
    required reset resource response secret secure security server service session settings shared signature
    signing source staging static storage store string system test timeout token type update user username
    validate validation value variable verify version with write your
""".split()
_SEQUENCES = "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890"

# Prepended to every context so that Zstandard entropy-codes literals even for short texts.
_WARM_UP_TEXT = (
    b"When a program starts, it usually looks for its Options in a few Places: the command_line, then a "
    b"File in the home/folder, and last of all whatever was built in. People who maintain such Things tend to "
    b"Choose long, descriptive_names, because they will be Read far more often than they are Typed. A good "
    b"one explains itself to the next Visitor, who may be in a hurry, working late, or quite new to the job. "
    b"Most are put together from ordinary words, joined by Underscores, hyphens or Capital letters; hardly any "
    b"look like noise. Anything drawn by throwing dice does, and that-is-exactly how it gives itself away.\n"
)


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind. An ``assign`` span includes the key name."""
    return [
        *(
            Span("assign", *match.span())
            for match in _ASSIGN.finditer(text)
            if len(match[2]) >= 8
        ),
        *(Span("access", *match.span()) for match in _ACCESS.finditer(text)),
        *(Span("hex", *match.span()) for match in _HEX.finditer(text)),
    ]


def _find_sensitive_spans(text: str) -> Iterator[tuple[int, int]]:
    in_private_key = covered_by(
        Span("key", *match.span()) for match in _PRIVATE_KEY.finditer(text)
    )
    for start, end in (
        match.span()
        for match in _CANDIDATE.finditer(text)
        if not _NUMBER_OR_TIMESTAMP.fullmatch(match[0])
    ):
        follows_cue = _SENSITIVE_BEFORE.search(
            text, max(start - _LOOKBEHIND_CHARS, 0), start
        )
        if (
            follows_cue
            or _SENSITIVE_START.match(text, start)
            or in_private_key(start, end)
        ):
            yield start, end


def find_common_identifiers(
    docs: DataFrame, limit: int = DICTIONARY_SIZE, text_column: str = "text"
) -> list[str]:
    """Return the top ``limit`` compound identifiers, such as ``retry_count`` or ``userName``, by document frequency.

    Only identifiers made of whole words qualify, so a key duplicated across many documents still scores as novel.
    """
    identifier_pattern = r"\b[a-z]{2,16}+(?:[_A-Z][a-z]{2,16}+){1,5}+\b"
    identifiers = F.explode(
        F.array_distinct(
            F.regexp_extract_all(
                sanitize_text(text_column), F.lit(identifier_pattern), 0
            )
        )
    )
    counts_df = docs.select(identifiers.alias("name")).groupBy("name").count()
    return [row.name for row in counts_df.orderBy(F.desc("count"), "name").take(limit)]


@dataclass(frozen=True)
class SecretScanner(SpanFinder):
    """Scores candidate secrets against ``identifiers`` and ``context_chars`` characters of context on each side."""

    identifiers: Sequence[str] = ()
    min_novelty: float = MIN_NOVELTY
    context_chars: int = 400

    def compressor(self) -> zstandard.ZstdCompressor:
        word_variants = (f"_{word}_ {word.title()} -{word}-" for word in _CODE_WORDS)
        content = " ".join(
            [*reversed(self.identifiers), _SEQUENCES, *word_variants]
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=16)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)

    def novelty(
        self, compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
    ) -> float:
        """Return the marginal compressed bytes per character, excluding repeats of the candidate from its context."""
        candidate = text[start:end]
        window_chars = self.context_chars + end - start
        before = text[max(start - window_chars, 0) : start].replace(
            candidate, "\0" * len(candidate)
        )
        after = text[end : end + window_chars].replace(candidate, "\0" * len(candidate))
        surrounding_text = (
            f"{after[: self.context_chars]}\n{before[-self.context_chars :]}"
        )
        context = _WARM_UP_TEXT + surrounding_text.replace("\0", "").encode()
        # Lowercase all-caps candidates, since their casing is stylistic and carries no information.
        normalised = candidate.lower() if candidate.isupper() else candidate
        added_bytes = len(compressor.compress(context + normalised.encode())) - len(
            compressor.compress(context)
        )
        return added_bytes / len(candidate)

    def _scan(self, compressor: zstandard.ZstdCompressor, text: str) -> list[Span]:
        spans = find_base_spans(text)
        in_base_span = covered_by(spans)
        for start, end in _find_sensitive_spans(text):
            if (
                not in_base_span(start, end)
                and self.novelty(compressor, text, start, end) >= self.min_novelty
            ):
                spans.append(Span("novel", start, end))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the findings for each text in a batch, sorted by start offset and then by ``KINDS`` order."""
        compressor = self.compressor()
        return scan_matching_texts(
            texts,
            _PREFILTER_PATTERN,
            lambda matching_texts: (
                self._scan(compressor, text) for text in matching_texts
            ),
        )
