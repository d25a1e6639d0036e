"""Validation rules for patient age and sex. Both fields are optional."""

from pyspark.sql import Column

MAX_AGE = 150
SEXES = ("M", "F")


def is_invalid_age(age: Column) -> Column:
    return age.isNotNull() & ~age.between(0, MAX_AGE)


def is_invalid_sex(sex: Column) -> Column:
    return sex.isNotNull() & ~sex.isin("", *SEXES)
