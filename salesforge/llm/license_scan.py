"""Licence notices in texts, by the Dice coefficient of word bigrams with licence templates.

A text is lower-cased and cut in words, whatever its line breaks. Every stretch of words that begins
and ends with a bigram of a template, and isn't so long or so poor in the template's bigrams that
the coefficient can't reach the threshold, is compared with it. A template's bigram counts once in a stretch,
any other one as often as it stands there. Only SQL functions are used, and no rows are shuffled.

Of stretches that overlap, the one that shares most bigrams with its template counts, then the one
most like it, then the first licence by name. Null and empty texts match nothing. Repeated rows and rows
without a key each have their own notices. Long licences are known by their opening
lines and by the notice that they ask for in files, short ones by their whole text too.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""
#: Names of licences and sentences by which texts state them.
TEMPLATES = {
    "MIT": [MIT, "Released under the MIT License.", "This project is licensed under the terms of the MIT license.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", APACHE, "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", GPL.format(3), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", GPL.format(2), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", BSD],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _with(value: Column, work: Callable[[Column], Column]) -> Column:
    """What `work` gives for a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), work), 1)


def _bigrams(text: Column) -> Column:
    def pairs(words: Column) -> Column:
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))

    return _with(_words(text), pairs)


def template_bigrams(spark: SparkSession, templates: dict[str, list[str]] = TEMPLATES) -> list[tuple[str, list[str]]]:
    """The licence and all bigrams of each template. Templates are a parameter of the program, not data, and so few."""
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    found = spark.createDataFrame(rows, "license string, template string").select("license", _bigrams(F.col("template")))
    return [tuple(row) for row in found.collect()]


def _table(templates: list[tuple[str, list[str]]], least: float) -> Column:
    """A constant array of the templates: distinct bigrams, how many of them a stretch needs, and most bigrams of a stretch."""
    rows = []
    for name, bigrams in templates:
        known = sorted({*bigrams})
        need, most = math.ceil(least / (2 - least) * len(known)), math.floor((2 - least) / least * len(bigrams))
        rows.append({"license": name, "known": known, "need": need, "most": most})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<license:string,known:array<string>,need:int,most:int>>")


def stretches(hits: Column, template: Column, least: float) -> Column:
    """For each hit (at, pair) of a template the stretch from there that is most like it, if any reaches `least`."""
    known, need, most = template["known"], template["need"], template["most"]
    state = "struct<hits:int,shared:int,best:struct<dice:double,shared:int,last:int>>"

    def with_earlier(own: Column) -> Column:
        """Each hit's place and that of the same bigram before it, as far back as a stretch can reach."""

        def place(hit: Column, i: Column) -> Column:
            near = F.slice(own, F.greatest(i - most, F.lit(0)) + 1, F.least(i, most))
            same = F.transform(F.filter(near, lambda other: other["pair"] == hit["pair"]), lambda other: other["at"])
            return F.struct(hit["at"].alias("at"), F.coalesce(F.array_max(same), F.lit(-1)).alias("earlier"))

        return F.transform(own, place)

    def best_from(own: Column, first: Column, i: Column) -> Column:
        def longer(done: Column, hit: Column) -> Column:
            count, shared = done["hits"] + 1, done["shared"] + (hit["earlier"] < first["at"]).cast("int")
            length = hit["at"] - first["at"] + 1
            dice = 2 * shared / (shared + length - count + F.size(known))
            best = F.greatest(done["best"], F.struct(dice.alias("dice"), shared.alias("shared"), hit["at"].alias("last")))
            return F.when(length > most, done).otherwise(F.struct(count.alias("hits"), shared.alias("shared"), best.alias("best")).cast(state))

        none = F.struct(F.lit(0), F.lit(0), F.struct(F.lit(0.0), F.lit(0), F.lit(0))).cast(state)
        best = F.aggregate(F.slice(own, i + 1, most), none, longer, lambda done: done["best"])
        close = F.get(own, i + need - 1)["at"] - first["at"] < most
        notice = lambda b: F.struct((-b["shared"]).alias("fewer"), (-b["dice"]).alias("less"), template["license"].alias("license"), first["at"].alias("first"), b["last"].alias("last"))
        return F.when(close, _with(best, notice))

    every = lambda own: F.filter(F.transform(own, lambda first, i: best_from(own, first, i)), lambda notice: -notice["less"] >= least)
    own = F.filter(hits, lambda hit: F.array_contains(known, hit["pair"]))
    enough = lambda own: F.when(F.size(own) >= need, _with(with_earlier(own), every))
    return F.when(F.size(hits) >= need, _with(own, enough))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """A row for each notice that states a licence: the key, line_no (from 1) where it begins, the licence and the coefficient."""
    known = [(name, bigrams) for name, bigrams in template_bigrams(docs.sparkSession, templates) if bigrams]
    every = sorted({pair for _, bigrams in known for pair in bigrams})
    table = _table(known, least)
    place = lambda pair, at: F.when(pair.isin(every), F.struct(at.alias("at"), pair.alias("pair")))
    hits = F.filter(F.transform(_bigrams(F.col("text")), place), lambda hit: hit.isNotNull())

    # Bigrams next to each other share a word.
    apart = lambda kept, new: ~F.exists(kept, lambda old: (new["first"] <= old["last"] + 1) & (old["first"] <= new["last"] + 1))
    best = lambda notices: F.aggregate(notices, F.slice(notices, 1, 0), lambda kept, new: F.when(apart(kept, new), F.concat(kept, F.array(new))).otherwise(kept))
    notices = lambda hits: F.array_sort(F.flatten(F.filter(F.transform(table, lambda template: stretches(hits, template, least)), lambda found: found.isNotNull())))
    found = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).withColumn("kept", _with(_with(hits, notices), best))

    # The line that holds a word: one more than the lines that end before it.
    lengths = F.when(F.size("kept") > 0, F.transform(F.split("text", r"\n"), lambda line: F.size(_words(line))))
    # An inner explode would add a filter that works the notices out again.
    rows = found.select("doc", lengths.alias("lengths"), F.explode_outer("kept").alias("notice")).where("notice is not null")
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
    further = lambda done, size: F.when(done["words"] > F.col("notice.first"), done).otherwise(F.struct((done["words"] + size).alias("words"), (done["line"] + 1).alias("line")))
    line = F.aggregate("lengths", start, further, lambda done: done["line"])
    return rows.select(F.col("doc").alias(key), line.alias("line_no"), "notice.license", (-F.col("notice.less")).alias("dice"))
