"""Scalar helpers registered for SQL behave like their column forms."""

from starcut.functions.text import register_sql_functions


def test_sql_scalar_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT str_len('Muñera') AS a, str_len(NULL) AS b, digits_only('(555) 010-0100 x7') AS c, "
        "digits_only('n/a') AS d, default_gender(NULL) AS e, default_gender('') AS f, "
        "default_date(NULL) AS g, default_date('1980-02-31') AS h").first()
    assert (row.a, row.b, row.c, row.d) == (6, None, "55501001007", "")
    assert (row.e, row.f, row.g, row.h) == ("U", "", "2099-12-31", "1980-02-31")
