"""Recognises people who are registered several times, by name and birth date."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from syncforge.session import cut_lineage

_DATE_FIRST = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
UNKNOWN_BIRTH = "1900-01-01"


def plain_name(name: str) -> str:
    """The name without accents, in lower case, with single spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", "".join(letters).lower()).strip()


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def birth_date(text: Column) -> Column:
    """The real date at the start of a text; the placeholder of unknown dates gives null."""
    found = F.regexp_extract(text, _DATE_FIRST, 1)
    iso = F.regexp_replace(found, r"\A(..)/(..)/(....)\z", "$3-$2-$1")
    return F.nullif(F.when(iso != "", iso.try_cast("date")), F.lit(UNKNOWN_BIRTH).cast("date"))


def near_names(people: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all ``person`` of one ``born`` whose ``name`` differs by one character at most.

    Names that differ in one place are equal once that place is left out.
    Each such group is tied to its least member, and a name with one character
    more is tied to the one without it, so links grow with the letters of the
    names and no pairs are formed.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    shorter = people.select("born", "person", "name", place).select("born", "person", "place", F.unhex(F.md5(F.concat(
        F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)")))).alias("rest"))
    added = shorter.join(people.select("born", F.unhex(F.md5("name")).alias("rest"), F.col("person").alias("b")), ["born", "rest"])
    least = shorter.groupBy("born", "rest", "place").agg(F.min("person").alias("b"), F.max("person").alias("last")).where("b <> last")
    replaced = shorter.join(least, ["born", "rest", "place"])
    return added.select(F.col("person").alias("a"), "b").union(replaced.select(F.col("person").alias("a"), "b")).where("a <> b")


def least_reachable(links: DataFrame) -> DataFrame:
    """``a`` and ``root``, the least value that it reaches, for every value with a link.

    Each round takes the least root of all neighbours, then that root's own
    root, so long chains need few rounds.
    """
    links = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = cut_lineage(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
    while True:
        near = links.join(roots.select(F.col("a").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = cut_lineage(roots.join(near, "a").select("a", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        further = step.select(F.col("a").alias("root"), F.col("root").alias("further"))
        found = cut_lineage(step.join(further, "root").select("a", "old", F.least("root", "further").alias("root")))
        roots = found.select("a", "root")
        if found.where("root <> old").isEmpty():
            return roots


def same_people(registrations: DataFrame) -> DataFrame:
    """``registration`` and ``person``, the least registration of the same person.

    Takes ``registration``, ``PatientName`` and ``DOB`` as sites wrote them.
    Two registrations belong together when their birth dates are equal and
    their names, apart from accents, case and spaces, differ by at most one
    character, directly or through others.  Without a name or a birth date a
    registration stays alone.
    """
    known = cut_lineage(registrations.select("registration", plain_names("PatientName").alias("name"), birth_date(F.col("DOB")).alias("born")))
    told = known.where("name <> '' and born is not null")
    people = cut_lineage(told.groupBy("born", "name").agg(F.min("registration").alias("person")))
    roots = least_reachable(near_names(people)).withColumnRenamed("a", "person")
    named = people.join(roots, "person", "left").select("born", "name", F.coalesce("root", "person").alias("person"))
    return known.join(named, ["born", "name"], "left").select("registration", F.coalesce("person", "registration").alias("person"))
