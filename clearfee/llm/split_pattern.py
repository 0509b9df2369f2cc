"""Cutting texts into the matches that byte-level BPE encodes one by one.

Most matches recur, so a worker encodes each one once and looks the others up.
"""

from __future__ import annotations

import re
import sys
import unicodedata

# Distinct matches that a worker remembers, and the longest one it does:
# together they bound the memory of the look-up tables.
MOST_REMEMBERED = 500_000
LONGEST_REMEMBERED = 64

# White space as Unicode defines it, which the split pattern below relies on.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def split_pattern() -> re.Pattern:
    """The split pattern of these vocabularies, for the module ``re``.

    That module has no classes for letters and numbers, but one for both; the
    numbers that are not decimal digits are listed here.  Such a long class is
    slow, so runs of Latin letters or common digits are tried first.
    """
    numbers = "".join(c for c in map(chr, range(sys.maxunicode + 1))
                      if unicodedata.category(c) in ("Nl", "No"))
    return re.compile(r"\x20?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af]++(?![^\W\d_])"
                      r"|'(?:[stmd]|re|ve|ll)|\x20?[0-9]++(?!\w)"
                      rf"|\x20?(?:[^\w{SPACE}]++|_)++"
                      rf"|(?=\x20?\w)\x20?(?:[^\W\d_{numbers}]+|[\d{numbers}]+)"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
