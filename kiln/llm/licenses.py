"""License scans: ordered signature rules over the words of a text.

A text is brought to one form, its lower-cased words joined by single spaces, so a rule needs no
variants for case, punctuation or line breaks. A rule runs only if its keyword occurs. Where finds overlap, the
rule of higher priority wins over everything inside its interval.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.words import PUNCTUATION

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: License id, keyword, name and how it is named in its address, all in words; the expressions match words joined by spaces.
LICENSES = (
    ("gpl-1.0", "general public", r"gnu general public license(?: as published by the free software foundation)? (?:version|v) ?1(?: 0)?", r"gnu org licenses (?:old licenses )?gpl 1 0"),
    ("gpl-2.0", "general public", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "general public", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.0", "general public", r"gnu (?:lesser|library) general public license (?:version|v) ?2(?: 0)?(?! 1)", r"gnu org licenses (?:old licenses )?lgpl 2 0"),
    ("lgpl-2.1", "general public", r"gnu lesser general public license (?:version|v) ?2 1", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "general public", r"gnu lesser general public license (?:version|v) ?3(?: 0)?", r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "affero", r"gnu affero general public license(?: (?:version|v) ?3(?: 0)?)?", r"gnu org licenses agpl 3 0"),
    ("gfdl-1.2", "free documentation", r"gnu free documentation license (?:version|v) ?1 2", r"gnu org licenses (?:old licenses )?fdl 1 2"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation license (?:version|v) ?1 3", r"gnu org licenses fdl 1 3"),
    ("apache-1.1", "apache", r"apache(?: software)? license (?:version|v) ?1 1", r"apache org licenses license 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? license (?:(?:version|v) ?)?2(?: 0)?", r"apache org licenses license 2 0"),
    ("mit", "mit", r"(?:the )?mit license", r"opensource org licenses? mit(?: license)?"),
    ("mit-0", "no attribution", r"mit no attribution(?: license)?", r"opensource org licenses? mit 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd license|(?:2|two) clause bsd license|bsd 2 clause(?: license)?)", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd license|(?:3|three) clause bsd license|bsd 3 clause(?: license)?)", r"opensource org licenses? bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd license|(?:4|four) clause bsd license|bsd 4 clause(?: license)?)", r"spdx org licenses bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd(?: license)?", r"opensource org licenses? 0bsd"),
    ("isc", "isc", r"(?:the )?isc license", r"opensource org licenses? isc(?: license)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:(?:version|v) ?)?1 1", r"mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:(?:version|v) ?)?2(?: 0)?", r"mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:(?:version|v) ?)?1(?: 0)?", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:(?:version|v) ?)?2(?: 0)?", r"eclipse org legal epl (?:2 0|v20)"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: (?:version|v) ?1 0)?(?! version 1 1)", r"opensource org licenses? cddl 1 0"),
    ("cddl-1.1", "common development", r"common development and distribution license (?:version|v) ?1 1", r"spdx org licenses cddl 1 1"),
    ("cpl-1.0", "common public", r"common public license(?: (?:version|v) ?1 0)?", r"opensource org licenses? cpl1 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-2.0", "attribution", r"creative commons attribution (?:license )?2 0", r"creativecommons org licenses by 2 0"),
    ("cc-by-2.5", "attribution", r"creative commons attribution (?:license )?2 5", r"creativecommons org licenses by 2 5"),
    ("cc-by-3.0", "attribution", r"creative commons attribution (?:license )?3 0", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "attribution", r"creative commons attribution (?:license )?4 0", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", "share", r"creative commons attribution share ?alike (?:license )?3 0", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "share", r"creative commons attribution share ?alike (?:license )?4 0", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nd-4.0", "deriv", r"creative commons attribution no ?deriv(?:ative)?s (?:license )?4 0", r"creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-4.0", "commercial", r"creative commons attribution non ?commercial (?:license )?4 0", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "commercial", r"creative commons attribution non ?commercial share ?alike (?:license )?4 0", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "commercial", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s (?:license )?4 0", r"creativecommons org licenses by nc nd 4 0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense org"),
    ("wtfpl", "public license", r"do what the fuck you want to public license", r"wtfpl net"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)? license", r"opensource org licenses? zlib(?: license)?"),
    ("libpng", "libpng", r"libpng license", r"libpng org pub png src libpng license"),
    ("bsl-1.0", "boost", r"boost software license(?: (?:version|v) ?1 0)?", r"boost org license 1 0"),
    ("artistic-1.0", "artistic", r"artistic license 1 0", r"opensource org licenses? artistic(?: license)? 1 0"),
    ("artistic-2.0", "artistic", r"artistic license 2 0", r"opensource org licenses? artistic(?: license)? 2 0"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql org about licence"),
    ("python-2.0", "python", r"python software foundation license(?: (?:version|v) ?2)?", r"python org (?:\w+ )?license"),
    ("php-3.01", "php", r"php license(?: (?:version|v) ?3 01)?", r"php net license 3 01"),
    ("ruby", "ruby", r"ruby license", r"ruby lang org en about license"),
    ("openssl", "openssl", r"openssl license", r"openssl org source license"),
    ("ofl-1.1", "font", r"sil open font license(?: (?:version|v) ?1 1)?", r"scripts sil org ofl"),
    ("eupl-1.1", "european union", r"european union public licen[cs]e (?:version|v) ?1 1", r"spdx org licenses eupl 1 1"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e (?:version|v) ?1 2", r"spdx org licenses eupl 1 2"),
    ("ms-pl", "microsoft", r"microsoft public license", r"opensource org licenses? ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"opensource org licenses? ms rl"),
    ("osl-3.0", "open software", r"open software license (?:(?:version|v) ?)?3 0", r"opensource org licenses? osl 3 0"),
    ("afl-3.0", "academic", r"academic free license (?:(?:version|v) ?)?3 0", r"opensource org licenses? afl 3 0"),
    ("ecl-2.0", "educational", r"educational community license (?:version|v) ?2 0", r"opensource org licenses? ecl 2 0"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: (?:version|v) ?1 0)?", r"opensource org licenses? upl"),
    ("ncsa", "ncsa", r"university of illinois ncsa open source license", r"opensource org licenses? ncsa"),
    ("lppl-1.3c", "latex", r"latex project public license(?: (?:version|v) ?1 3c)?", r"latex project org lppl"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: (?:version|v) ?1 0)?", r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", "data commons", r"open data commons attribution license(?: (?:version|v) ?1 0)?", r"opendatacommons org licenses by"),
    ("pddl-1.0", "public domain", r"public domain dedication and license", r"opendatacommons org licenses pddl"),
    ("sspl-1.0", "server side", r"server side public license(?: (?:version|v) ?1)?", r"mongodb com licensing server side public license"),
    ("busl-1.1", "business source", r"business source license(?: 1 1)?", r"mariadb com bsl11"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2 0)?", r"elastic co licensing elastic license"),
    ("qpl-1.0", "q public", r"q public license(?: (?:version|v) ?1 0)?", r"opensource org licenses? qpl 1 0"),
    ("vim", "vim", r"vim license", r"vimhelp org uganda txt"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license", r"w3 org consortium legal (?:\d+ )?copyright software"),
    ("icu", "icu", r"icu license", r"spdx org licenses icu"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", r"opensource org licenses? hpnd"),
    ("beerware", "beer", r"(?:the )?beer ?ware license", r"spdx org licenses beerware"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? license(?: agreement)?(?: (?:version|v) ?2 1)?", r"cecill info licences licence cecill v2 1"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software license(?: (?:version|v) ?2)?", r"license coscl org cn mulanpsl2"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: 1 0 0)?", r"blueoakcouncil org license 1 0 0"),
    ("zpl-2.1", "zope", r"zope public license(?: (?:version|v) ?2 1)?", r"opensource org licenses? zpl 2 1"),
    ("apsl-2.0", "apple", r"apple public source license(?: (?:version|v) ?2 0)?", r"opensource apple com apsl"),
)
#: Further names of licenses: id, keyword and name.
NAMES = (
    ("python-2.0", "psf license", r"psf license(?: (?:version|v) ?2)?"),
    ("libpng", "png reference library", r"png reference library license"),
    ("cc-by-1.0", "cc by", r"cc by v?1 0"),
    ("cc-by-2.0", "cc by", r"cc by v?2 0"),
    ("cc-by-2.5", "cc by", r"cc by v?2 5"),
    ("cc-by-3.0", "cc by", r"cc by v?3 0"),
    ("cc-by-4.0", "cc by", r"cc by v?4 0"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-sa-1.0", "cc by sa", r"cc by sa v?1 0"),
    ("cc-by-sa-2.0", "cc by sa", r"cc by sa v?2 0"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa v?2 5"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa v?3 0"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa v?4 0"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-nd-1.0", "cc by nd", r"cc by nd v?1 0"),
    ("cc-by-nd-2.0", "cc by nd", r"cc by nd v?2 0"),
    ("cc-by-nd-2.5", "cc by nd", r"cc by nd v?2 5"),
    ("cc-by-nd-3.0", "cc by nd", r"cc by nd v?3 0"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd v?4 0"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc-1.0", "cc by nc", r"cc by nc v?1 0"),
    ("cc-by-nc-2.0", "cc by nc", r"cc by nc v?2 0"),
    ("cc-by-nc-2.5", "cc by nc", r"cc by nc v?2 5"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc v?3 0"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc v?4 0"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc-sa-1.0", "cc by nc sa", r"cc by nc sa v?1 0"),
    ("cc-by-nc-sa-2.0", "cc by nc sa", r"cc by nc sa v?2 0"),
    ("cc-by-nc-sa-2.5", "cc by nc sa", r"cc by nc sa v?2 5"),
    ("cc-by-nc-sa-3.0", "cc by nc sa", r"cc by nc sa v?3 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", r"cc by nc sa v?4 0"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-nd-2.0", "cc by nc nd", r"cc by nc nd v?2 0"),
    ("cc-by-nc-nd-2.5", "cc by nc nd", r"cc by nc nd v?2 5"),
    ("cc-by-nc-nd-3.0", "cc by nc nd", r"cc by nc nd v?3 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", r"cc by nc nd v?4 0"),
)
#: Sentences of license texts that are copied without the license's name.
TEXTS = (
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "neither the name", r"neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "boost", r"distributed under the boost software license"),
    ("proprietary", "all rights reserved", r"all rights reserved(?: worldwide)?"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
)


class Signature(NamedTuple):
    """A rule: higher priorities suppress lower ones inside their finds; ``weight`` is how sure a find is."""

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float


def signatures() -> list[Signature]:
    """All rules: for each license its tag in a source file, its address and its names; and known sentences."""
    out = []
    for label, keyword, name, address in LICENSES:
        tag = re.escape(re.sub(r"[^a-z0-9]+", " ", label)).replace(r"\ ", " ")
        out.append(Signature(label, "spdx license", rf"spdx license identifier {tag}(?: only| or later)?", 4, 1.0))
        out.append(Signature(label, address.partition(" ")[0], address, 3, 0.95))
        out.append(Signature(label, keyword, name, 2, 0.9))
    out += [Signature(label, keyword, name, 2, 0.9) for label, keyword, name in NAMES]
    return out + [Signature(label, keyword, text, 1, 0.8) for label, keyword, text in TEXTS]


class LicenseScanner:
    """Finds labels in one text at a time."""

    def __init__(self) -> None:
        self.form = bytes(0x20 if i in PUNCTUATION else i for i in range(256))
        self.phrases = [(x.encode(), self.whole(x), label) for x, label in PHRASES.items()]
        self.by_keyword: dict[bytes, list] = {}
        for x in signatures():
            self.by_keyword.setdefault(x.keyword.encode(), []).append((self.whole(x.pattern), x))

    @staticmethod
    def whole(pattern: str) -> re.Pattern:
        """The pattern, from the start of a word to the end of one."""
        return re.compile(rf"(?<!\S)(?:{pattern})(?!\S)".encode())

    def __call__(self, text: pa.Buffer | None) -> dict:
        words = (text or pa.py_buffer(b"")).to_pybytes().lower().translate(self.form).split(b" ")
        words = [x for x in words if x]
        n_words, form = len(words), b" ".join(words)
        del words
        found = []
        for phrase, pattern, label in self.phrases:
            if phrase in form:
                found += [(m.start(), m.end(), label) for m in pattern.finditer(form)]
        first, last = min(found, default=None), max(found, default=None)

        finds = []
        for keyword, rules in self.by_keyword.items():
            if keyword in form:
                finds += [(-x.priority, m.start() - m.end(), m.start(), m.end(), x) for pattern, x in rules for m in pattern.finditer(form)]
        finds.sort(key=lambda x: x[:4])
        kept: list[tuple] = []
        outer: list[tuple[int, int]] = []  # the kept places that no other contains, in order of start and so of end
        for _, _, start, end, rule in finds:
            at = bisect_right(outer, start, key=lambda x: x[0])
            if at and end <= outer[at - 1][1]:
                continue
            kept.append((start, end, rule))
            inside = at
            while inside < len(outer) and outer[inside][1] <= end:
                inside += 1
            outer[at - (at > 0 and outer[at - 1][0] == start) : inside] = [(start, end)]

        base = {label for _, _, label in found}
        return {
            "n_words": n_words, "n_base": len(found), "first_word": first and form.count(b" ", 0, first[0]), "last_word": last and form.count(b" ", 0, last[0]),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {x.label for _, _, x in kept})),
            "score": max([0.7 if base else 0.0, *(x.weight for _, _, x in kept)]),
            "finds": self.in_words(form, sorted(kept, key=lambda x: x[:2])),
        }

    @staticmethod
    def in_words(form: bytes, kept: list[tuple]) -> list[dict]:
        """Label, first word and number of words of each find, which are in order."""
        out, at, words = [], 0, 0
        for start, end, rule in kept:
            words += form.count(b" ", at, start)
            at = start
            out.append({"label": rule.label, "start": words, "words": form.count(b" ", start, end) + 1})
        return out


FINDS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, "
    "finds array<struct<label:string,start:bigint,words:bigint>>"
)


def license_finds(text: Column) -> Column:
    """A struct of ``FINDS`` for each whole text.

    Words are runs of letters, digits and non-ASCII characters, A to Z lower-cased. ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` tell of ``PHRASES``; ``finds`` are the rules' finds that none of higher priority
    covers, ``labels`` all labels and ``score`` how sure the surest find is. Null and empty texts have no finds.
    """

    @F.arrow_udf(FINDS)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner()
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())])
        longs = [(x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")]
        kind = pa.struct([*longs, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("finds", pa.list_(place))])
        for batch in texts:
            yield pa.array([scanner(text.as_buffer()) for text in batch], kind)

    return scan(text)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", license_finds(F.col("text")).alias("found"))
    return docs.select("doc_id", *[f"found.{x}" for x in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")])
