"""Topic rules of the feed: a language and a term matched as a whole token, ignoring case.

A term found as a whole token starts and ends between letters and digits, so
its first word is a whole word of the text too. Rules are looked up by that
word, and a post costs the same however many rules there are.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.functions.text import contains_any

_WORD = r"[\p{L}\p{Nd}]+"
_SIGN = r"[^\p{L}\p{Nd}]"
_SEPARATOR = r"[^\p{L}\p{Nd}]+"
# No Unicode letter or digit directly before or after the term.
_BEFORE = r"(?<![\p{L}\p{Nd}])\Q"
_AFTER = r"\E(?![\p{L}\p{Nd}])"
#: Up to so many first words are searched for in a text before it is cut into words, which costs more.
SEARCHED_WORDS = 32


def rule_ids(rules: DataFrame, text: Column, lang: Column) -> Column:
    """Array of the ids of the rules a post matches, ascending; empty for a null text or language.

    The rules are configuration that people write, so they are read into the
    plan. A term without letters and digits is looked up by its first sign.
    """
    lowered = F.lower("term")
    word = F.regexp_extract(lowered, _WORD, 0)
    key = F.when(word != "", word).otherwise(F.substring(lowered, 1, 1))
    known = defaultdict(list)
    signs = False
    rules = rules.where("term IS NOT NULL AND lang IS NOT NULL")
    for rule in rules.select("rule_id", "lang", lowered.alias("term"), word.alias("word"), key.alias("key")).collect():
        one_word = rule.term == rule.word != ""
        known[rule.key].append({"rule_id": rule.rule_id, "lang": rule.lang, "term": rule.term, "one_word": one_word})
        signs |= rule.word == ""
    if not known:
        return F.array().cast("array<bigint>")

    table = F.from_json(F.lit(json.dumps(known)), "map<string,array<struct<rule_id:bigint,lang:string,term:string,one_word:boolean>>>")
    none = F.array().cast("array<bigint>")
    # Of words that hold others of them, only the others need to be searched for.
    parts = [k for k in known if not any(other in k for other in known if other != k)] if len(known) <= SEARCHED_WORDS else []

    def found_in(lowered: Column) -> Column:
        keys = F.split(lowered, _SEPARATOR)
        if signs:
            keys = F.concat(keys, F.regexp_extract_all(lowered, F.lit(_SIGN), F.lit(0)), F.array(F.lit("")))
        met = F.filter(F.array_distinct(keys), lambda k: k.isin(*known))
        near = F.flatten(F.transform(met, lambda k: F.element_at(table, k)))

        def matches(rule: Column) -> Column:
            # A pattern is compiled for each text, so only texts that hold the term get there.
            pattern = F.concat(F.lit(_BEFORE), rule["term"], F.lit(_AFTER))
            return (rule["lang"] == lang) & (rule["one_word"] | (F.contains(lowered, rule["term"]) & F.regexp_like(lowered, pattern)))

        found = F.array_sort(F.transform(F.filter(near, matches), lambda rule: rule["rule_id"]))
        return F.when(contains_any(lowered, parts), found) if parts else found

    # The text is lower-cased once, and only if a rule has its language.
    found = F.get(F.transform(F.array(F.lower(text)), found_in), F.lit(0))
    spoken = {rule["lang"] for same_key in known.values() for rule in same_key}
    return F.coalesce(F.when(lang.isin(*spoken), found), none)
