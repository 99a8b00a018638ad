"""Country, city and language jobs: constrained loads, key and orphan checks,
lookups, child lists and the entity views with their JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relations import Rules, check_rules, children_of, lookup, nest_children, split_load
from tessera.session import load_table, run_dir
from tessera.sources.relational import read_in_ranges

# The seven values the continent column may hold.
CONTINENTS = ["Asia", "Europe", "North America", "Africa", "Oceania", "Antarctica", "South America"]

# Declared defaults of the country table, used when an input lacks the column.
COUNTRY_DEFAULTS = {
    "code": "",
    "name": "",
    "continent": "Asia",
    "region": "",
    "surface_area": 0.0,
    "population": 0,
    "local_name": "",
    "government_form": "",
    "code2": "",
}
CITY_DEFAULTS = {"name": "", "country_code": "", "district": "", "population": 0}
LANGUAGE_DEFAULTS = {"country_code": "", "language": "", "is_official": "F", "percentage": 0.0}

COUNTRY_COLUMNS = [
    "code", "name", "continent", "region", "surface_area", "indep_year", "population", "life_expectancy",
    "gnp", "gnp_old", "local_name", "government_form", "head_of_state", "capital", "code2",
]


def country_rules() -> Rules:
    """Not-null, length, continent and unique-code rules of the country table."""
    return Rules(
        not_null=["code", "name", "continent", "region", "surface_area", "population", "local_name",
                  "government_form", "code2"],
        max_length={"code": 3, "code2": 2},
        one_of={"continent": CONTINENTS},
        defaults=COUNTRY_DEFAULTS,
        unique=("duplicate_code", ["code"]),
    )


def city_rules(country: DataFrame) -> Rules:
    """Not-null, length, unique-id and country-link rules of the city table."""
    return Rules(
        not_null=["id", "name", "country_code", "district", "population"],
        max_length={"country_code": 3},
        defaults=CITY_DEFAULTS,
        unique=("duplicate_id", ["id"]),
        foreign_keys=[("unknown_country_code", "country_code", country, "code")],
    )


def language_rules(country: DataFrame) -> Rules:
    """Not-null, official-flag, composite-key and country-link rules of the language table."""
    return Rules(
        not_null=["country_code", "language", "is_official", "percentage"],
        max_length={"country_code": 3},
        one_of={"is_official": ["T", "F"]},
        defaults=LANGUAGE_DEFAULTS,
        unique=("duplicate_key", ["country_code", "language"]),
        foreign_keys=[("unknown_country_code", "country_code", country, "code")],
    )


def country_constrained_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check country rows; write accepted rows and rejected rows with reasons."""
    checked = check_rules(load_table(spark, data_dir, "country"), country_rules())
    stored = split_load(checked, run_dir(spark, "country-load"), strict)
    return stored.select("code", "name", "reasons")


def city_constrained_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check city rows, including their link to a country; write both outcomes."""
    country = load_table(spark, data_dir, "country")
    checked = check_rules(load_table(spark, data_dir, "city"), city_rules(country))
    stored = split_load(checked, run_dir(spark, "city-load"), strict)
    return stored.select("id", "name", "country_code", "reasons")


def country_language_constrained_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check language rows, including their link to a country; write both outcomes."""
    country = load_table(spark, data_dir, "country")
    checked = check_rules(load_table(spark, data_dir, "country_language"), language_rules(country))
    stored = split_load(checked, run_dir(spark, "language-load"), strict)
    return stored.select("country_code", "language", "is_official", "percentage", "reasons")


def _accepted(spark: SparkSession, data_dir: str, table: str, rules: Rules) -> DataFrame:
    """Rows of ``table`` that keep its rules; the others are stored beside them with their reasons."""
    checked = check_rules(load_table(spark, data_dir, table), rules)
    return split_load(checked, run_dir(spark, f"{table}-accepted")).where(F.col("accepted").cast("boolean"))


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid country's capital, cities and official languages, from valid rows only.

    Cities and languages are grouped per country before they are joined, so
    neither multiplies the other.
    """
    raw = load_table(spark, data_dir, "country")
    country = _accepted(spark, data_dir, "country", country_rules())
    city = _accepted(spark, data_dir, "city", city_rules(raw))
    language = _accepted(spark, data_dir, "country_language", language_rules(raw))
    capitals = city.select(F.col("id").alias("capital"), F.col("name").alias("capital_name"))
    # The greatest population wins, then the lowest id.
    largest = F.max(F.struct("population", -F.col("id").cast("long"), "name"))
    cities = city.groupBy(F.col("country_code").alias("code")).agg(
        F.count(F.lit(1)).alias("cities"), F.sum("population").alias("city_population"), largest["name"].alias("largest_city")
    )
    official = language.where("is_official = 'T'").groupBy(F.col("country_code").alias("code"))
    languages = official.agg(F.array_sort(F.collect_list("language")).alias("official_languages"))
    return (
        country.select("code", "name", "population", "capital")
        .join(capitals, "capital", "left")
        .join(cities, "code", "left")
        .join(languages, "code", "left")
        .select(
            "code", "name", "population", "capital_name",
            F.coalesce("cities", F.lit(0).cast("long")).alias("cities"),
            F.coalesce("city_population", F.lit(0).cast("long")).alias("city_population"),
            "largest_city",
            F.coalesce("official_languages", F.array().cast("array<string>")).alias("official_languages"),
        )
    )


def language_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated speakers of each language over all valid countries, and how many countries list it."""
    raw = load_table(spark, data_dir, "country")
    country = _accepted(spark, data_dir, "country", country_rules()).select(F.col("code").alias("country_code"), "population")
    language = _accepted(spark, data_dir, "country_language", language_rules(raw)).where("percentage BETWEEN 0 AND 100")
    return language.join(country, "country_code").groupBy("language").agg(
        F.sum(F.col("population") * F.col("percentage") / 100).alias("speakers"),
        F.count(F.lit(1)).alias("countries"),
        F.count_if(F.col("is_official") == "T").alias("official_in"),
    )


def _orphans(child: DataFrame, country: DataFrame) -> DataFrame:
    codes = country.select(F.col("code").alias("country_code")).filter(F.col("country_code").isNotNull())
    return child.filter(F.col("country_code").isNotNull()).join(codes, on="country_code", how="left_anti")


def city_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """City rows whose country code names no country."""
    city = load_table(spark, data_dir, "city")
    return _orphans(city, load_table(spark, data_dir, "country")).select("id", "name", "country_code")


def country_language_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language rows whose country code names no country."""
    langs = load_table(spark, data_dir, "country_language")
    orphans = _orphans(langs, load_table(spark, data_dir, "country"))
    return orphans.select("country_code", "language", "is_official", "percentage")


def _repeated(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    counts = df.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counts.select(
        F.lit(table).alias("table_name"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"), "n"
    )


def world_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row in country, city or country_language."""
    return (
        _repeated(load_table(spark, data_dir, "country"), "country", ["code"])
        .unionByName(_repeated(load_table(spark, data_dir, "city"), "city", ["id"]))
        .unionByName(
            _repeated(load_table(spark, data_dir, "country_language"), "country_language", ["country_code", "language"])
        )
    )


def country_list_all(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    ranges: int = 8,
) -> DataFrame:
    """Every country row with every column unchanged.

    Given ``jdbc_url``, the ``country`` table of that database is read in
    ``ranges`` parallel ranges of ``population`` (bounds from the table's own
    minimum and maximum, so no row is missed); otherwise the Parquet table in
    ``data_dir`` is read.
    """
    if jdbc_url is None:
        return load_table(spark, data_dir, "country").select(*COUNTRY_COLUMNS)
    props = jdbc_properties or {}
    bounds = spark.read.jdbc(
        jdbc_url, "(SELECT MIN(population) AS lo, MAX(population) AS hi FROM country) b", properties=props
    ).first()
    lo, hi = (bound or 0 for bound in bounds)  # by position: databases differ in the case of names
    table = read_in_ranges(spark, jdbc_url, "country", "population", lo, max(hi, lo + 1), ranges, props)
    return table.select(*COUNTRY_COLUMNS)


def country_json(country: DataFrame) -> DataFrame:
    """``code, json``: the entity's fields in order; nulls written, child lists hidden."""
    body = F.struct("code", "name", "continent", "region", "population")
    return country.select("code", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def country_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country rendered as its JSON body."""
    return country_json(load_table(spark, data_dir, "country"))


COUNTRY_SUMMARY = ["code", "name", "continent", "region", "population"]
DEFAULT_CODES = ["FVF", "QQO", "QQO", "NONE"]
DEFAULT_NAMES = ["Relboorelstan", "Ashskorel", "Ashskorel", "Nowhere"]


def country_lookup_by_code(spark: SparkSession, data_dir: str, codes: list[str] | DataFrame = DEFAULT_CODES) -> DataFrame:
    """Country rows whose code equals a requested code."""
    return lookup(load_table(spark, data_dir, "country"), "code", codes).select(*COUNTRY_SUMMARY)


def country_lookup_by_name(spark: SparkSession, data_dir: str, names: list[str] | DataFrame = DEFAULT_NAMES) -> DataFrame:
    """Country rows whose name equals a requested name; names are not unique."""
    return lookup(load_table(spark, data_dir, "country"), "name", names).select(*COUNTRY_SUMMARY)


def city_view(city: DataFrame) -> DataFrame:
    """The city entity: id as decimal text, name, country code."""
    return city.select(F.col("id").cast("string").alias("id"), "name", "country_code")


def language_view(langs: DataFrame) -> DataFrame:
    """The language entity: ``percentage`` as a 32-bit float named ``percent``."""
    return langs.select("language", "country_code", "is_official", F.col("percentage").cast("float").alias("percent"))


def city_entity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row in the city entity's shape."""
    return city_view(load_table(spark, data_dir, "city"))


def language_entity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language row in the language entity's shape."""
    return language_view(load_table(spark, data_dir, "country_language"))


def cities_of_country(spark: SparkSession, data_dir: str, codes: list[str] | DataFrame = DEFAULT_CODES) -> DataFrame:
    """Cities of the requested countries that exist."""
    chosen = lookup(load_table(spark, data_dir, "country"), "code", codes)
    return city_view(children_of(load_table(spark, data_dir, "city"), "country_code", chosen, "code"))


def languages_of_country(spark: SparkSession, data_dir: str, codes: list[str] | DataFrame = DEFAULT_CODES) -> DataFrame:
    """Language rows of the requested countries that exist."""
    chosen = lookup(load_table(spark, data_dir, "country"), "code", codes)
    langs = load_table(spark, data_dir, "country_language")
    return language_view(children_of(langs, "country_code", chosen, "code"))


def country_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country row with its sorted city list and language list."""
    country = load_table(spark, data_dir, "country").select("code", "name")
    city = load_table(spark, data_dir, "city")
    langs = load_table(spark, data_dir, "country_language")
    nested = nest_children(
        country,
        "code",
        {
            "cities": (city, "country_code", [F.col("id"), F.col("name")]),
            "languages": (
                langs,
                "country_code",
                [F.col("language"), F.col("is_official"), F.col("percentage").cast("float").alias("percent")],
            ),
        },
    )
    return nested.select("code", "name", "cities", "languages")


def _codes_sql(codes: list[str]) -> str:
    return ", ".join("'" + c.replace("'", "''") + "'" for c in codes)


COUNTRY_LOOKUP_BY_CODE_SQL = f"""
SELECT code, name, continent, region, population FROM country WHERE code IN ({_codes_sql(DEFAULT_CODES)})
"""
COUNTRY_LOOKUP_BY_NAME_SQL = f"""
SELECT code, name, continent, region, population FROM country WHERE name IN ({_codes_sql(DEFAULT_NAMES)})
"""
CITIES_OF_COUNTRY_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, name, country_code FROM city
WHERE country_code IN (SELECT code FROM country WHERE code IN ({_codes_sql(DEFAULT_CODES)}))
"""
LANGUAGES_OF_COUNTRY_SQL = f"""
SELECT language, country_code, is_official, CAST(percentage AS FLOAT) AS percent FROM country_language
WHERE country_code IN (SELECT code FROM country WHERE code IN ({_codes_sql(DEFAULT_CODES)}))
"""
CITY_ORPHAN_CHECK_SQL = """
SELECT id, name, country_code FROM city
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM country WHERE code IS NOT NULL)
"""
COUNTRY_LANGUAGE_ORPHAN_CHECK_SQL = """
SELECT country_code, language, is_official, percentage FROM country_language
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM country WHERE code IS NOT NULL)
"""
WORLD_PRIMARY_KEY_CHECK_SQL = """
SELECT 'country' AS table_name, [code] AS key_values, count(*) AS n FROM country
WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'city', [CAST(id AS VARCHAR)], count(*) FROM city WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'country_language', [country_code, language], count(*) FROM country_language
WHERE country_code IS NOT NULL AND language IS NOT NULL GROUP BY country_code, language HAVING count(*) > 1
"""
COUNTRY_LIST_ALL_SQL = f"SELECT {', '.join(COUNTRY_COLUMNS)} FROM country"
CITY_ENTITY_VIEW_SQL = "SELECT CAST(id AS VARCHAR) AS id, name, country_code FROM city"
LANGUAGE_ENTITY_VIEW_SQL = (
    "SELECT language, country_code, is_official, CAST(percentage AS FLOAT) AS percent FROM country_language"
)
COUNTRY_CONSTRAINED_LOAD_SQL = """
SELECT code, name, list_sort(list_filter([
    CASE WHEN code IS NULL THEN 'null_code' END,
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN continent IS NULL THEN 'null_continent' END,
    CASE WHEN region IS NULL THEN 'null_region' END,
    CASE WHEN surface_area IS NULL THEN 'null_surface_area' END,
    CASE WHEN population IS NULL THEN 'null_population' END,
    CASE WHEN local_name IS NULL THEN 'null_local_name' END,
    CASE WHEN government_form IS NULL THEN 'null_government_form' END,
    CASE WHEN code2 IS NULL THEN 'null_code2' END,
    CASE WHEN length(code) > 3 THEN 'too_long_code' END,
    CASE WHEN length(code2) > 2 THEN 'too_long_code2' END,
    CASE WHEN continent NOT IN ('Asia', 'Europe', 'North America', 'Africa', 'Oceania', 'Antarctica',
                                'South America') THEN 'bad_continent' END,
    CASE WHEN code IS NOT NULL AND count(*) OVER (PARTITION BY code) > 1 THEN 'duplicate_code' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM country
"""
CITY_CONSTRAINED_LOAD_SQL = """
SELECT id, name, country_code, list_sort(list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN country_code IS NULL THEN 'null_country_code' END,
    CASE WHEN district IS NULL THEN 'null_district' END,
    CASE WHEN population IS NULL THEN 'null_population' END,
    CASE WHEN id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
    CASE WHEN length(country_code) > 3 THEN 'too_long_country_code' END,
    CASE WHEN country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM country WHERE code IS NOT NULL)
         THEN 'unknown_country_code' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM city
"""
COUNTRY_LANGUAGE_CONSTRAINED_LOAD_SQL = """
SELECT country_code, language, is_official, percentage, list_sort(list_filter([
    CASE WHEN country_code IS NULL THEN 'null_country_code' END,
    CASE WHEN language IS NULL THEN 'null_language' END,
    CASE WHEN is_official IS NULL THEN 'null_is_official' END,
    CASE WHEN percentage IS NULL THEN 'null_percentage' END,
    CASE WHEN is_official NOT IN ('T', 'F') THEN 'bad_is_official' END,
    CASE WHEN length(country_code) > 3 THEN 'too_long_country_code' END,
    CASE WHEN country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM country WHERE code IS NOT NULL)
         THEN 'unknown_country_code' END,
    CASE WHEN country_code IS NOT NULL AND language IS NOT NULL
          AND count(*) OVER (PARTITION BY country_code, language) > 1 THEN 'duplicate_key' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM country_language
"""
COUNTRY_AS_JSON_SQL = """
SELECT code, to_json(struct_pack(code := code, name := name, continent := continent, region := region,
                                 population := population))::VARCHAR AS json
FROM country
"""
COUNTRY_WITH_CHILDREN_SQL = """
SELECT c.code, c.name,
  coalesce((SELECT list({'id': t.id, 'name': t.name} ORDER BY t.id, t.name) FROM city t WHERE t.country_code = c.code),
           []) AS cities,
  coalesce((SELECT list({'language': l.language, 'is_official': l.is_official,
                         'percent': CAST(l.percentage AS FLOAT)}
                        ORDER BY l.language NULLS FIRST, l.is_official, CAST(l.percentage AS FLOAT))
            FROM country_language l WHERE l.country_code = c.code), []) AS languages
FROM country c
"""
_ACCEPTED = f"""
  countries AS (SELECT * FROM country WHERE code IN (
    SELECT code FROM ({COUNTRY_CONSTRAINED_LOAD_SQL}) WHERE len(reasons) = 0)),
  languages AS (SELECT * FROM country_language WHERE (country_code, language) IN (
    SELECT (country_code, language) FROM ({COUNTRY_LANGUAGE_CONSTRAINED_LOAD_SQL}) WHERE len(reasons) = 0))
"""
COUNTRY_REPORT_SQL = f"""
WITH {_ACCEPTED},
  cities AS (SELECT * FROM city WHERE id IN (SELECT id FROM ({CITY_CONSTRAINED_LOAD_SQL}) WHERE len(reasons) = 0))
SELECT code, name, population, (SELECT any_value(c.name) FROM cities c WHERE c.id = k.capital) AS capital_name,
  (SELECT count(*) FROM cities c WHERE c.country_code = k.code) AS cities,
  (SELECT coalesce(sum(c.population), 0)::BIGINT FROM cities c WHERE c.country_code = k.code) AS city_population,
  (SELECT arg_max(c.name, (c.population, -c.id)) FROM cities c WHERE c.country_code = k.code) AS largest_city,
  (SELECT coalesce(list(l.language ORDER BY l.language), []) FROM languages l
   WHERE l.country_code = k.code AND l.is_official = 'T') AS official_languages
FROM countries k
"""
LANGUAGE_SPEAKERS_SQL = f"""
WITH {_ACCEPTED}
SELECT language, sum(population * percentage / 100) AS speakers, count(*) AS countries,
  count(*) FILTER (is_official = 'T') AS official_in
FROM languages JOIN countries ON code = country_code
WHERE percentage BETWEEN 0 AND 100 GROUP BY language
"""
