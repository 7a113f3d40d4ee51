"""Column names and table schemas shared across the library."""

KEY_COLUMNS = ("country", "year")
ID_COLUMNS = ("country", "year", "iso_code")

# The first columns of every published table and codebook, in published order.
LEADING_COLUMNS = ("country", "year", "iso_code", "population", "gdp")

CODEBOOK_FIELDS = ("column_name", "description", "unit", "source")

WORLD = "World"

ENERGY_COLUMN = "primary_energy_consumption"
TEMPERATURE_CHANGE_COLUMN = "temperature_change_from_ghg"
FUEL_COLUMNS = (
    "coal_co2",
    "oil_co2",
    "gas_co2",
    "cement_co2",
    "flaring_co2",
    "other_industry_co2",
)

# All measures reported by providers, sorted by name. Other published measures derive from these.
MEASURES = (
    "cement_co2",
    "co2",
    "coal_co2",
    "consumption_co2",
    "flaring_co2",
    "gas_co2",
    "land_use_change_co2",
    "methane",
    "nitrous_oxide",
    "oil_co2",
    "other_industry_co2",
    "primary_energy_consumption",
    "temperature_change_from_ch4",
    "temperature_change_from_co2",
    "temperature_change_from_ghg",
    "temperature_change_from_n2o",
    "total_ghg",
    "total_ghg_excluding_lucf",
)

# Measures grouped by the type of source that reports them.
SOURCE_MEASURES = {
    "carbon": ("co2", *FUEL_COLUMNS, "consumption_co2", "land_use_change_co2"),
    "energy": (ENERGY_COLUMN,),
    "gases": ("methane", "nitrous_oxide", "total_ghg", "total_ghg_excluding_lucf"),
    "warming": tuple(name for name in MEASURES if name.startswith("temperature")),
}

ORIGIN_SCHEMA = (
    "struct<producer:string,title:string,title_snapshot:string,"
    "attribution:string,date_published:string,url_main:string>"
)

COLUMN_METADATA_SCHEMA = (
    "title string, title_public string, description_short string, description string, "
    f"unit string, origins array<{ORIGIN_SCHEMA}>"
)

# The panel has no fixed schema: besides its leading columns, it may have any numeric columns.
TABLE_SCHEMAS = {
    "observations": (
        "obs_id bigint, provider string, version string, entity string, year int, "
        "measure string, unit string, value double, sent_at timestamp"
    ),
    "denominators": "country string, year int, population bigint, gdp double",
    "entities": "country string, iso_code string, kind string, fold_into string",
    "aliases": "raw_name string, standard_name string, reason string",
    "country_groups": (
        "group_name string, kind string, parent_group string, base_group string, "
        "excluded array<string>"
    ),
    "memberships": "group_name string, country string",
    "formulas": "column_name string, operation string, operands array<string>, factor double",
    "column_meta": f"column_id bigint, dataset string, column_name string, {COLUMN_METADATA_SCHEMA}",
    "lineage": "column_id bigint, operand int, input_id bigint",
    "catalog_index": (
        "path string, tier string, channel string, namespace string, dataset string, version string"
    ),
    "release_archive": (
        "release_id bigint, dataset string, version string, data_csv string, "
        "codebook_csv string, data_json string"
    ),
}
