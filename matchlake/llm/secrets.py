"""Secret scans: known patterns, and strings that a tokenizer cannot shorten.

Three patterns find assigned passwords and keys, access-key ids and long
hexadecimal runs. Beyond them, a token-efficiency test looks at every long
unbroken run of key characters: ordinary words take few tokens of a trained
vocabulary, random strings take about one token for every two characters.
Digests of usual lengths, UUIDs and plain numbers are known identifiers and
are left out of that test (the patterns still report them).

Each text is scanned whole, where it lies; nothing is shuffled. A null or empty
text has no findings; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.packing import PATTERN

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(
    r"[0-9]+"
    r"|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}")
KINDS = ("assign", "access", "hex", "random")


def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _blanked(text: str, found: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of the findings."""
    parts, done = [], 0
    for start, _, end in sorted(found):
        if end > done:
            start = max(start, done)
            parts += [text[done:start], " " * (end - start)]
            done = end
    return "".join(parts) + text[done:]


def find_secrets(text: str, encoding: tiktoken.Encoding, chars_per_token: float = 2.0) -> list[tuple[int, int, int]]:
    """Findings as (start, index in ``KINDS``, end), in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= 20:
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        for m in KEY_RUN.finditer(_blanked(text, found)):
            if not IDENTIFIER.fullmatch(m[0]) and len(m[0]) < chars_per_token * len(encoding.encode_ordinary(m[0])):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _joined(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def _scanner(rank_file: str, chars_per_token: float):
    def scan(frames):
        encoding = load_ranks(rank_file)
        for frame in frames:
            all_found = [find_secrets(t or "", encoding, chars_per_token) for t in frame["text"]]
            out = pd.DataFrame({"doc_id": frame["doc_id"]})
            for kind, name in enumerate(KINDS):
                out[f"n_{name}"] = [sum(k == kind for _, k, _ in found) for found in all_found]
            out["base_sha256"] = [hashlib.sha256(_joined([f for f in found if f[1] < 3]).encode()).hexdigest() for found in all_found]
            out["spans"] = [_joined(found) for found in all_found]
            yield out
    return scan


def scan_secrets(docs: DataFrame, rank_file: str, chars_per_token: float = 2.0) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern findings and all ``spans``.

    Spans are ``kind:start:end`` in code points, end exclusive, by start.
    ``rank_file`` is a tiktoken rank file that every executor can open.
    """
    return docs.select("doc_id", F.col("text")).mapInPandas(
        _scanner(rank_file, chars_per_token),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
