"""Finding licence notices by matching template markup.

A template is a licence wording with markup: ``<<beginOptional>>`` and
``<<endOptional>>`` frame words that may be missing, and ``<<var;N>>`` stands
for up to N words of any kind (a name, a year, a title).  Everything else is
mandatory and must stand in the text word for word.  Case and punctuation
never matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from botsift.llm.columns import plain_words, with_columns

OPEN, CLOSE, ANY = "<<beginOptional>>", "<<endOptional>>", b""

#: Short mentions, and the labels they stand for.
PHRASES = {
    "under the MIT License": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files <<beginOptional>>(the \"Software\")<<endOptional>>, to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> "
    "shall be included in all copies or substantial portions of the Software. ")
MIT_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;20>> BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
    "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
ISC_GRANT = (
    "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or "
    "without fee is hereby granted")
ISC_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var;20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;20>> BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: <<var;1>> Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. <<var;1>> Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
    "the distribution. ")
BSD_NAMES = (
    "<<var;1>> Neither the name <<var;20>> nor the names of <<var;8>> contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY <<var;20>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;20>> BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON "
    "ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
    "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Whole licences, with all their mandatory wording: (label, wording with markup).
LICENSES = [
    ("mit", MIT_GRANT + MIT_DISCLAIMER),
    ("mit", MIT_GRANT + MIT_DISCLAIMER.replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
    ("json", MIT_GRANT + "The Software shall be used for Good, not Evil. " + MIT_DISCLAIMER),
    ("isc", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies. " + ISC_DISCLAIMER),
    ("0bsd", ISC_GRANT + ". " + ISC_DISCLAIMER),
    ("bsd", BSD_GRANT + BSD_DISCLAIMER),
    ("bsd", BSD_GRANT + BSD_NAMES + BSD_DISCLAIMER),
]

#: Mentions of a licence by name, in the wordings that notices use.
MENTIONS = [
    ("gpl-2", "<<beginOptional>>under the terms of the<<endOptional>> GNU General Public License <<beginOptional>>as "
              "published by the Free Software Foundation; either<<endOptional>> version 2"),
    ("gpl-3", "<<beginOptional>>under the terms of the<<endOptional>> GNU General Public License <<beginOptional>>as "
              "published by the Free Software Foundation; either<<endOptional>> version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl-3", "GNU Affero General Public License <<var;8>> version 3"),
    ("mpl-2", "Mozilla Public License, <<beginOptional>>v.<<endOptional>> <<beginOptional>>Version<<endOptional>> 2.0"),
    ("apache-2", "Licensed under the Apache License <<beginOptional>>, Version<<endOptional>> 2.0"),
    ("cc-by-nc", "Creative Commons Attribution <<beginOptional>>-<<endOptional>> NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution <<beginOptional>>-<<endOptional>> ShareAlike"),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("proprietary", "Copyright <<var;8>> All rights reserved"),
]
NOTICES = LICENSES + MENTIONS


@dataclass(frozen=True)
class Template:
    """A token automaton: ``steps[i]`` is (word or ANY, states that may follow).

    ``anchor`` is the longest run of mandatory words; it starts ``before[0]`` to
    ``before[1]`` words after the template does.
    """

    label: str
    steps: tuple
    starts: frozenset
    anchor: bytes
    before: tuple


def compile_template(label: str, markup: str) -> Template:
    """Turn markup into an automaton over words."""
    parts: list[tuple[bytes, bool, int]] = []  # word, may be skipped, group of words skipped together
    group = optional = 0
    for piece in re.split(r"(<<.*?>>)", markup):
        if piece == OPEN:
            group, optional = group + 1, group + 1
        elif piece == CLOSE:
            optional = 0
        elif m := re.fullmatch(r"<<var;(\d+)>>", piece):
            if optional:
                raise ValueError("a replaceable region can't stand inside an optional one")
            for _ in range(int(m[1])):
                group += 1
                parts.append((ANY, True, group))
        elif piece.startswith("<<"):
            raise ValueError(f"unknown markup {piece}")
        else:
            parts += [(w, bool(optional), optional) for w in plain_words(piece.encode())]
    end = len(parts)

    def reach(i: int) -> set[int]:
        """States that may read the next word when state ``i`` is next; ``end`` accepts."""
        out, ahead = set(), [i]
        while ahead:
            i = ahead.pop()
            if i in out:
                continue
            out.add(i)
            if i < end and parts[i][1] and (i == 0 or parts[i - 1][2] != parts[i][2]):
                ahead.append(next((j for j in range(i, end) if parts[j][2] != parts[i][2]), end))
        return out

    runs, run = [], []
    for i, (_, skippable, _) in enumerate(parts + [(ANY, True, -1)]):
        if skippable:
            runs, run = [*runs, run] if run else runs, []
        else:
            run.append(i)
    if not runs:
        raise ValueError("a template needs mandatory words")
    best = max(runs, key=lambda r: sum(len(parts[i][0]) for i in r))
    return Template(label, tuple((parts[i][0], frozenset(reach(i + 1))) for i in range(end)), frozenset(reach(0)),
                    b" " + b" ".join(parts[i][0] for i in best) + b" ",
                    (sum(not p[1] for p in parts[:best[0]]), best[0]))


def match_end(template: Template, words: list[bytes], at: int) -> int | None:
    """End of the longest match that starts at word ``at``."""
    states, found, last = template.starts, None, len(template.steps)
    while True:
        if last in states:
            found = at
        if at == len(words):
            return found
        states = frozenset().union(*(after for i in states if i < last
                                     for word, after in [template.steps[i]] if word in (ANY, words[at])))
        if not states:
            return found
        at += 1


def find_template(template: Template, words: list[bytes], line: bytes) -> list[tuple[int, int]]:
    """(first word, end) of every place where ``template`` matches; ``line`` joins ``words`` by spaces."""
    places, seen, at, count = [], -1, line.find(template.anchor), 0
    counted = 0
    while at >= 0:
        count += line.count(b" ", counted, at)
        counted = at
        for start in range(max(seen + 1, count - template.before[1], 0), count - template.before[0] + 1):
            end = match_end(template, words, start)
            if end is not None and end > count:
                places.append((start, end))
                seen = start if template.before[1] == 0 else count
                break
        at = line.find(template.anchor, at + 1)
    return places


def find_licenses(docs: DataFrame, *, text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``docs`` with the licence notices of each text.

    New columns: ``places``, an array of (label, first word, end word, whether
    it is one of ``phrases``); ``n_words``; ``covered``, the share of words
    inside any notice.  Null, empty and wordless texts have no places and a
    share of 0.
    """
    whole = {label for label, _ in LICENSES}
    templates = ([(True, compile_template(label, t)) for t, label in phrases.items()]
                 + [(False, compile_template(label, t)) for label, t in notices])

    def scan(texts):
        out = ([], [], [])
        for value in texts:
            words = plain_words(value or b"")
            line = b" " + b" ".join(words) + b" "
            places = [(t.label, a, b, phrase) for phrase, t in templates if t.anchor in line
                      for a, b in find_template(t, words, line)]
            if any(label in whole for label, *_ in places):  # "All rights reserved" is part of many free licences' notices
                places = [p for p in places if p[0] != "proprietary"]
            inside = {i for _, a, b, _ in places for i in range(a, b)}
            out[0].append([{"label": x, "first": a, "end": b, "phrase": p} for x, a, b, p in places])
            out[1].append(len(words))
            out[2].append(len(inside) / len(words) if words else 0.0)
        return out

    return with_columns(docs, "places ARRAY<STRUCT<label: STRING, first: BIGINT, end: BIGINT, phrase: BOOLEAN>>, "
                              "n_words BIGINT, covered DOUBLE", scan, text)
