"""Declared schemas and integrity rules of the travel tables.

Each table is declared once: its columns and Spark types, and the rules the
schema states (required columns, text widths, allowed values, unique names,
references to other tables). Loaders, checks and cascades read these
declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
Y = T.ByteType()
D = T.DateType()
NTZ = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The key is the first column."""
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str = "restrict"   # "cascade" or "restrict"
    on_update: str = "cascade"    # "cascade" or "restrict"


@dataclass(frozen=True)
class UniqueRule:
    name: str
    table: str
    columns: tuple[str, ...]
    collated: tuple[str, ...]     # the text columns compared by collation


TABLES: dict[str, TableSpec] = {t.name: t for t in [
    TableSpec("continents", (("cont_id", L), ("cont_name", S)),
              required=("cont_id", "cont_name"), widths={"cont_name": 25}),
    TableSpec("countries", (("ctry_id", L), ("ctry_name", S), ("id_cont", L)),
              required=("ctry_id", "id_cont"), widths={"ctry_name": 45}),
    TableSpec("cities", (("cit_id", L), ("cit_name", S), ("id_country", L)),
              required=("cit_id", "cit_name", "id_country"), widths={"cit_name": 60}),
    TableSpec("customers", (("cust_id", L), ("cust_name", S), ("cust_surname", S),
                            ("cust_card_no", S), ("cust_address", S)),
              required=("cust_id", "cust_name", "cust_surname"),
              widths={"cust_name": 50, "cust_surname": 50, "cust_card_no": 20,
                      "cust_address": 100}),
    TableSpec("hotels", (("hot_id", L), ("hot_loc_id", L), ("hot_price_per_night", dec(10, 2)),
                         ("hot_price_currency", S), ("hot_address", S), ("hot_telephone_no", S),
                         ("hot_contact_email", S), ("hot_name", S)),
              required=("hot_id", "hot_loc_id"),
              widths={"hot_price_currency": 6, "hot_address": 50, "hot_telephone_no": 20,
                      "hot_contact_email": 45, "hot_name": 30}),
    TableSpec("flights", (("fli_id", L), ("fli_start_point", L), ("fli_end_point", L),
                          ("fli_start_time", NTZ), ("fli_end_time", NTZ), ("fli_class", S),
                          ("fli_layover_bool", B), ("fli_layover_no", Y), ("fli_layover_pos", Y),
                          ("fli_layover_loc", L), ("fli_layover_duration", dec(4, 2)),
                          ("fli_price", dec(8, 2)), ("fli_price_currency", S)),
              required=("fli_id", "fli_start_point", "fli_end_point", "fli_start_time",
                        "fli_end_time", "fli_class", "fli_layover_bool", "fli_layover_no"),
              widths={"fli_price_currency": 10}),
    TableSpec("employees", (("emp_id", L), ("emp_name", S), ("emp_surname", S),
                            ("position_id", L), ("emp_salary", S), ("emp_start_date", S),
                            ("emp_end_date", D), ("emp_phone_no", S)),
              required=("emp_id", "emp_name", "emp_surname", "position_id", "emp_salary",
                        "emp_start_date"),
              widths={"emp_name": 45, "emp_surname": 60, "emp_phone_no": 20}),
    TableSpec("buses", (("bus_id", L), ("driver_id", L)), required=("bus_id",)),
    TableSpec("packages", (("pack_id", L), ("pack_title", S), ("pack_description", S),
                           ("pack_location_id", L), ("pack_hotel_id", L), ("pack_duration", Y),
                           ("pack_price", dec(10, 2)), ("pack_price_currency", S),
                           ("pack_ppl_no", Y), ("pack_start_date", D), ("pack_end_date", D),
                           ("pack_discount_at", Y), ("pack_discount_amnt", dec(4, 2)),
                           ("pack_transport_included", B), ("pack_flight_no", S),
                           ("pack_bus_no", L)),
              required=("pack_id", "pack_title", "pack_location_id", "pack_duration",
                        "pack_ppl_no", "pack_start_date", "pack_end_date"),
              widths={"pack_title": 30, "pack_price_currency": 3, "pack_flight_no": 30}),
    TableSpec("bookings", (("book_id", L), ("book_customer_id", L), ("book_package_id", L),
                           ("book_no_of_pack_purchased", I)),
              required=("book_id", "book_customer_id", "book_package_id",
                        "book_no_of_pack_purchased")),
    TableSpec("place_requests", (("req_id", L), ("req_time", NTZ), ("kind", S),
                                 ("place_name", S), ("parent_name", S)),
              required=("req_id", "req_time", "kind")),
    TableSpec("dump_lines", (("file_name", S), ("line_no", L), ("line", S)),
              required=("file_name", "line_no", "line")),
    TableSpec("script_lines", (("file_name", S), ("line_no", L), ("line", S)),
              required=("file_name", "line_no", "line")),
    TableSpec("package_drafts", (("draft_id", L), ("location_id", L), ("start_date", D),
                                 ("end_date", D), ("flight_no", S)),
              required=("draft_id", "location_id", "start_date", "end_date")),
    *[TableSpec(name, (("order_id", L), ("order_amount", dec(12, 2)), ("advance_amount", dec(12, 2)),
                       ("order_date", D), ("customer_id", L), ("agent_id", L)),
                required=("order_id", "order_amount", "order_date", "customer_id", "agent_id"))
      for name in ("agent_orders", "day_orders")],
]}

# The staff table as the schema declares it, once its text columns are typed.
EMPLOYEES_TYPED = TableSpec(
    "employees", (("emp_id", L), ("emp_name", S), ("emp_surname", S), ("position_id", L),
                  ("emp_salary", dec(4, 2)), ("emp_start_date", D), ("emp_end_date", D),
                  ("emp_phone_no", S)),
    required=TABLES["employees"].required, widths=TABLES["employees"].widths)

# Tables whose required columns are checked (every table with declared rules).
CHECKED_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights",
                  "employees", "packages", "bookings")

# Tables whose first column is a primary key.
KEYED_TABLES = ("continents", "countries", "cities", "customers", "hotels", "flights",
                "employees", "buses", "packages", "bookings", "place_requests")

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("countries", "id_cont", "continents", "cont_id", "cascade", "cascade"),
    ForeignKey("cities", "id_country", "countries", "ctry_id", "cascade", "cascade"),
    ForeignKey("buses", "driver_id", "employees", "emp_id", "restrict", "cascade"),
    ForeignKey("flights", "fli_start_point", "cities", "cit_id", "restrict", "cascade"),
    ForeignKey("flights", "fli_end_point", "cities", "cit_id", "restrict", "cascade"),
    ForeignKey("flights", "fli_layover_loc", "cities", "cit_id", "restrict", "restrict"),
    ForeignKey("hotels", "hot_loc_id", "cities", "cit_id", "restrict", "cascade"),
    ForeignKey("packages", "pack_location_id", "cities", "cit_id", "restrict", "cascade"),
    ForeignKey("packages", "pack_bus_no", "buses", "bus_id", "restrict", "cascade"),
    ForeignKey("packages", "pack_hotel_id", "hotels", "hot_id", "restrict", "cascade"),
    ForeignKey("bookings", "book_customer_id", "customers", "cust_id", "restrict", "cascade"),
    ForeignKey("bookings", "book_package_id", "packages", "pack_id", "restrict", "cascade"),
)

UNIQUE_RULES: tuple[UniqueRule, ...] = (
    UniqueRule("continents.cont_name", "continents", ("cont_name",), ("cont_name",)),
    UniqueRule("countries.ctry_name", "countries", ("ctry_name",), ("ctry_name",)),
    UniqueRule("cities.name_country", "cities", ("cit_name", "id_country"), ("cit_name",)),
)

# Allowed flight classes.
FLIGHT_CLASSES = ("First", "Business", "Economy")

# Declared defaults of the flight columns that may be omitted from an insert.
FLIGHT_DEFAULTS = {"fli_layover_bool": False, "fli_layover_no": 0, "fli_layover_pos": None,
                   "fli_layover_loc": None, "fli_layover_duration": None}

# Declared default of the booking quantity.
BOOKING_QUANTITY_DEFAULT = 1

# Declared defaults by table; any other column that an insert omits is NULL.
COLUMN_DEFAULTS = {"flights": FLIGHT_DEFAULTS,
                   "bookings": {"book_no_of_pack_purchased": BOOKING_QUANTITY_DEFAULT}}

# Name columns that are stored upper-cased and trimmed, as the insert triggers do it.
NORMALIZED_COLUMNS = ("cont_name", "ctry_name", "cit_name", "hot_name")


def spec(name: str) -> TableSpec:
    return TABLES[name]
