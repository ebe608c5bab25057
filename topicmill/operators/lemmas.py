"""Noun lemmatisation driven by a caller-supplied lexicon and exception list.

A token ``t`` has these candidate lemmas: ``t`` itself; then, when ``t`` is a
listed irregular form, each of its listed lemmas; otherwise ``t`` with each
matching suffix rule applied.  Candidates outside the lexicon are discarded;
the shortest survivor wins, ties to the alphabetically smallest; with no
survivor ``t`` is kept.

Because every candidate must be a lexicon entry, the complete
``form -> lemma`` table can be derived from the lexicon and the exception
list alone, by running the suffix rules backwards from each lemma.  Its size
is bounded by ``len(SUFFIX_RULES) + 1`` times the lexicon plus the exception
list, whatever the number of posts.  That table is built with Spark joins and
aggregations, size-checked and broadcast, then applied to token lists per
Arrow batch without shuffling the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.batch import replace_tokens_udf

# Noun suffix rules, (inflected ending, replacement), as WordNet's
# morphological processor defines them for nouns.
SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

# Largest form->lemma table that is broadcast to every task.
MAX_BROADCAST_FORMS = 5_000_000


def lemma_table(lexicon: DataFrame, exceptions: DataFrame,
                lemma_col: str = "lemma", form_col: str = "form") -> DataFrame:
    """``(form, lemma)`` for every token whose lemma differs from itself.

    One pass over the lexicon emits each entry as its own candidate and every
    form a suffix rule would turn into it; irregular forms take their listed
    lemmas instead of suffix candidates.  The shortest candidate per form
    wins, ties to the alphabetically smallest.
    """
    lex = lexicon.select(F.col(lemma_col).alias("lemma")).where(F.col("lemma").isNotNull()).distinct()
    exc = (exceptions.select(F.col(form_col).alias("form"), F.col(lemma_col).alias("lemma"))
           .where(F.col("form").isNotNull() & F.col("lemma").isNotNull()))
    exc_forms = exc.select("form").distinct()

    lemma = F.col("lemma")
    by_rule = [
        F.when(lemma.endswith(repl) if repl else F.lit(True),
               F.struct(F.concat(F.substring(lemma, 1, F.length(lemma) - len(repl)) if repl else lemma,
                                 F.lit(ending)).alias("form"), lemma.alias("lemma")))
        for ending, repl in SUFFIX_RULES
    ]
    suffix = (lex.select(F.explode(F.filter(F.array(*by_rule), lambda c: c.isNotNull())).alias("c"))
              .select("c.form", "c.lemma")
              .join(exc_forms, "form", "left_anti"))
    irregular = exc.join(lex, "lemma", "left_semi").select("form", "lemma")
    own = lex.select(F.col("lemma").alias("form"), F.col("lemma"))
    best = (suffix.unionByName(irregular).unionByName(own)
            .groupBy("form")
            .agg(F.min(F.struct(F.length("lemma").alias("n"), F.col("lemma").alias("lemma"))).alias("best")))
    return best.select("form", F.col("best.lemma").alias("lemma")).where(F.col("form") != F.col("lemma"))


def lemmatizer(lexicon: DataFrame, exceptions: DataFrame, max_forms: int = MAX_BROADCAST_FORMS):
    """Prepare once, apply many times: returns ``f(df, tokens_col, out_col)``.

    Raises ``ValueError``, before any posts are read, when the word lists give
    more than ``max_forms`` forms.
    """
    table = lemma_table(lexicon, exceptions)
    rows = table.limit(max_forms + 1).collect()
    if len(rows) > max_forms:
        raise ValueError(f"the lexicon gives more than {max_forms} inflected forms")
    udf = replace_tokens_udf(table.sparkSession.sparkContext.broadcast(([r["form"] for r in rows], [r["lemma"] for r in rows])))

    def run(df: DataFrame, tokens_col: str = "tokens", out_col: str = "lemmas") -> DataFrame:
        return df.withColumn(out_col, udf(F.col(tokens_col)))

    return run


def lemmatize(df: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
              tokens_col: str = "tokens", out_col: str = "lemmas",
              max_forms: int = MAX_BROADCAST_FORMS) -> DataFrame:
    """Replace each token with its lemma, keeping positions; add ``out_col``."""
    return lemmatizer(lexicon, exceptions, max_forms)(df, tokens_col, out_col)
