"""License scans: known sentences, then rules over the order in which they stand.

A text is searched for sentences that licences and licence notices consist of, each
from a sentence or line start to a sentence or line end, however it is wrapped.  The
text becomes the short sequence of its known sentences, and a rule fits where its own
sequence stands in it without a gap.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of licences and notices, by the name that rules use.
SENTENCES = {
    "apache_notice": ["Licensed under the Apache License, Version 2.0",
                      "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache_comply": ["you may not use this file except in compliance with the License"],
    "apache_as_is": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
                     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "mit_notice": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "The MIT License (MIT)"],
    "mit_grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                  "permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit_keep_notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                        "portions of the Software"],
    "gpl3_notice": ["This work is licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU General Public License, version 3"],
    "gpl_free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl2_free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                  "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "gpl_no_warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "bsd_grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met"],
    "bsd_source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd_binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                   "disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd_names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                  "derived from this software without specific prior written permission"],
    "isc_grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies"],
    "mpl_notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc_by_nc_notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "cc_by_notice": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
    "cc_by_sa_notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "all_rights": ["All rights reserved"],
}

# Licences and the sentence sequences that state them, the more specific first.
RULES = [
    ("Apache-2.0", ["apache_notice", "apache_comply", "apache_as_is"]),
    ("Apache-2.0", ["apache_notice"]),
    ("MIT", ["mit_grant", "mit_keep_notice"]),
    ("MIT", ["mit_notice"]),
    ("GPL-3.0-or-later", ["gpl_free", "gpl_no_warranty"]),
    ("GPL-2.0-or-later", ["gpl2_free", "gpl_no_warranty"]),
    ("GPL-3.0", ["gpl3_notice"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("ISC", ["isc_grant"]),
    ("MPL-2.0", ["mpl_notice"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_notice"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_notice"]),
    ("CC-BY-4.0", ["cc_by_notice"]),
    ("Proprietary", ["all_rights"]),
]

_LINE_START = r"\n[^\p{L}\p{N}]+"  # with blank lines and comment marks before it
_SENTENCE_END = r"[.;:!?](?=\s)|(?<=\blicense\")\)|(?<=[\s(](?:\w|\d\d))\)"
_MARKS = r"[^\p{L}\p{N}\n|]+"


def _words(sentence: str) -> str:
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def _form(sentence: str) -> str:
    """Expression for a sentence in prepared text; only its own inner marks may stand in it."""
    parts = re.split(r"[.;:!?]\s", sentence)
    return r"[ \n|]++".join(_words(part).replace(" ", r"[ \n]++") for part in parts)


def _any_of(names: list[str]) -> str:
    """Expression for the sentences of these names, longer ones first."""
    texts = sorted(chain.from_iterable(SENTENCES[n] for n in names), key=len, reverse=True)
    return "(?:" + "|".join(map(_form, texts)) + ")"


def _prepared(text: Column) -> Column:
    """Lower-case words, with a bar at each sentence end and a line feed at each line end."""
    lines = F.concat(F.lit("\n"), F.translate(F.lower(text), "|", " "), F.lit("\n"))
    for form, mark in ((_LINE_START, "\n"), (_SENTENCE_END, "|"), (_MARKS, " ")):
        lines = F.regexp_replace(lines, form, mark)
    return lines


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with ``known_sentences`` and ``licenses`` of each whole text.

    Licences come in the order of ``RULES``, each once.  A text without known sentences,
    such as an empty or null one, has two empty arrays.  "All rights reserved" right before
    a licence belongs to that licence's copyright line and doesn't make the text proprietary.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Most texts name no licence at all; one search settles them.
    may = F.lower(text).rlike("licen[sc]e|redistribut|permission|rights|warranty|copyright|cc by")
    found = docs.withColumn("__prepared", F.when(may, _prepared(text)).otherwise(F.lit("")))
    names = F.create_map(*[F.lit(x) for name, texts in SENTENCES.items() for t in texts for x in (_words(t), name)])
    sentences = F.regexp_extract_all("__prepared", F.lit(rf"[\n|] ?({_any_of(list(SENTENCES))})(?= ?[\n|])"), F.lit(1))
    openings = _any_of([first for _, (first, *_) in RULES if first != "all_rights"])
    reserved = F.col("__prepared").rlike(rf"[\n|] ?{_any_of(['all_rights'])}(?= ?[\n|])(?![ \n|]++{openings} ?[\n|])")
    with_names = found.withColumns({
        "known_sentences": F.transform(sentences, lambda s: names[F.regexp_replace(s, r"[ \n|]+", " ")]),
        "__reserved": reserved}).drop("__prepared")
    sequence = F.concat(F.lit("|"), F.array_join("known_sentences", "|"), F.lit("|"))
    fits = [F.when(sequence.contains("|" + "|".join(names) + "|"), F.lit(licence)) for licence, names in RULES]
    licences = F.array_distinct(F.array_compact(F.array(*fits)))
    licences = F.when(F.col("__reserved"), licences).otherwise(F.array_remove(licences, "Proprietary"))
    # The three-clause licence contains the two-clause one.
    return with_names.withColumn("licenses", F.when(F.array_contains(licences, "BSD-3-Clause"), F.array_remove(licences, "BSD-2-Clause")).otherwise(licences)).drop("__reserved")
