"""How many guesses a password takes, by the cheapest way to build it.

A value is cut into known words, dates, repeats, keyboard walks and single
characters. Every piece costs the logarithm of the guesses an attacker who knows
the piece's kind needs; dynamic programming finds the cheapest cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log10

# Words people build passwords from, most common first.
COMMON_WORDS = """
password admin welcome letmein qwerty login master dragon monkey secret test guest root user changeme
default example sample hello love sunshine princess football baseball shadow superman batman summer winter
spring autumn monday friday january october december company server database oracle service account access
private public token key pass word my the is it not your placeholder dummy none null true false todo
insert here value string temp demo dev prod staging system manager office home house money freedom whatever
trustno starwars pokemon michael jordan jennifer thomas robert daniel ashley charlie andrew george harley
ranger hunter buster soccer hockey killer pepper ginger cookie banana orange apple cheese coffee computer
internet google amazon windows linux mobile phone email mail web site page data file code cloud green blue
red black white silver golden happy lucky angel baby girl boy king queen
""".split()

KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("4@8310$57!", "aabeiosstl")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
DATE_GUESSES = log10(366 * 120)
PIECE_GUESSES = log10(2)


class WordCosts:
    """log10 of the guesses for each word of a list, most common first."""

    def __init__(self, words: Iterable[str]):
        self.costs: dict[str, float] = {}
        for rank, word in enumerate(words, 1):
            self.costs.setdefault(word, log10(rank + 1))
        self.longest = max(map(len, self.costs), default=0)


COMMON = WordCosts(COMMON_WORDS)


def _neighbours() -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for r, row in enumerate(KEYBOARD_ROWS):
        for i, key in enumerate(row):
            around = {row[j] for j in (i - 1, i + 1) if 0 <= j < len(row)}
            for other, shift in ((r - 1, (0, 1)), (r + 1, (-1, 0))):
                if 0 <= other < len(KEYBOARD_ROWS):
                    line = KEYBOARD_ROWS[other]
                    around |= {line[i + s] for s in shift if 0 <= i + s < len(line)}
            near[key] = around
    return near


NEAR = _neighbours()


def alphabet_size(value: str) -> int:
    """Size of the character classes that occur, as a brute-force attack tries them."""
    if re.fullmatch(r"[0-9]+", value):
        return 10
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return 16
    return (26 * bool(re.search("[a-z]", value)) + 26 * bool(re.search("[A-Z]", value))
            + 10 * bool(re.search("[0-9]", value)) + 33 * bool(re.search(r"[^A-Za-z0-9]", value))) or 1


def guess_cost(value: str, words: WordCosts = COMMON) -> float:
    """log10 of the guesses for the cheapest way to build ``value``; 0 for the empty value.

    The work grows in proportion to the length. Words and dates are short. A repeat
    or walk starts where its run of characters starts, or within the reach of a
    word or date that runs into it; any later start would pay for
    single characters that the run covers anyway.
    """
    ranks, longest = words.costs, words.longest
    lower = value.lower()
    plain = lower.translate(LEET)
    single = log10(alphabet_size(value))
    dates = {}
    for start in range(len(value)):
        if value[start].isdigit() and (found := DATE.match(value, start)):
            dates.setdefault(found.end(), []).append(start)
    reach = max(longest, 10)
    best = [0.0]
    same = walk = 0
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + single
        for start in range(max(0, end - longest), end):
            rank = ranks.get(lower[start:end])
            spelled = 0.0
            if rank is None and (rank := ranks.get(plain[start:end])) is not None:
                spelled = PIECE_GUESSES
            if rank is not None:
                spelled += PIECE_GUESSES * (value[start:end] != lower[start:end])
                cost = min(cost, best[start] + rank + spelled + PIECE_GUESSES)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + DATE_GUESSES + PIECE_GUESSES)
        if end > 1:
            if lower[end - 1] != lower[end - 2]:
                same = end - 1
            step = ord(value[end - 1]) - ord(value[end - 2])
            if not (lower[end - 1] in NEAR.get(lower[end - 2], ()) or abs(step) == 1):
                walk = end - 1
        for run, least, ways in ((same, 3, 1), (walk, 4, 4)):
            for start in range(run, min(run + reach, end - least) + 1):
                cost = min(cost, best[start] + single + log10(ways * (end - start)) + PIECE_GUESSES)
        best.append(cost)
    return best[-1]
