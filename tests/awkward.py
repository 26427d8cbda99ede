"""Small edge-case tables with boundary values, nulls and duplicates. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "a\t",
    "é",
    "e\u0301",
    "\uff5e",
    "😀",
    'say "hi"',
    "x,y",
    "c:\\",
    "a\r\nb",
]
UNICODE_LOOKALIKES = ["ß", "ss", "ø", "o", "한", "\u1112\u1161\u11ab"]
DATES = [
    None,
    date(2019, 1, 31),
    date(2019, 9, 8),
    date(2020, 1, 30),
    date(2020, 1, 31),
    date(2020, 2, 29),
    date(2020, 9, 8),
    date(2021, 2, 28),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2025, 1, 15),
    date(2025, 2, 14),
    date(2026, 3, 15),
]
BIRTHDAYS = [
    None,
    date(1975, 1, 15),
    date(1975, 1, 16),
    date(1992, 2, 29),
    date(2005, 1, 15),
    date(2005, 1, 16),
]
BIRTHDAYS += [date(2026, 1, 14), date(2061, 7, 4)]

# Valid and deliberately malformed CSV field values.
CSV_FIELDS = {
    "text": [
        "",
        '""',
        "SO1",
        "SO2",
        '"SO3"',
        '"a,b"',
        '"a""b"',
        " x ",
        "a\\",
        "é" * 50,
        '"' + '""' * 50 + '"',
    ],
    "integer": ["", "1", "2", "3", '"4"', "+5", "-0", "0" * 30 + "7", "32767"],
    "date": ["", "2020-02-29", "2021-03-01", '"2023-12-31"'],
    "bad text": ['a"b', '"open', '"a"b', ' "a"', "x" * 51, "a,b"],
    "bad integer": [
        '""',
        " 1",
        "1.0",
        "1e3",
        "1\n",
        "٣",
        "+",
        "32768",
        "2147483648",
        "9223372036854775808",
    ],
    "bad date": [
        '""',
        "2021-02-29",
        "2021-2-3",
        "21-02-03",
        "2021-02-03 ",
        "2021-02-03T00",
        "0000-01-01",
    ],
}
CSV_LAYOUTS = {
    "dim_customers": "integer integer text text text text text text date date",
    "dim_products": "integer integer text text text text text text integer text date",
    "fact_sales": "text integer integer date date date integer integer integer",
    "returns": "text integer",
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table that satisfy its data contract but are otherwise unconstrained."""
    rng = random.Random(seed)

    def generate_rows(
        n_rows: int, add_duplicates: bool = True, **column_specs
    ) -> list[dict]:
        rows = [
            {
                name: spec(index) if callable(spec) else rng.choice(spec)
                for name, spec in column_specs.items()
            }
            for index in range(n_rows)
        ]
        rows += rng.choices(rows, k=n_rows // 4 if add_duplicates else 0)
        rng.shuffle(rows)
        return rows

    def list_generator(*entries: str, max_items: int = 4):
        def generate_value(_: int) -> str | None:
            return (
                None
                if rng.random() < 0.1
                else ",".join(rng.choices(entries, k=rng.randint(0, max_items)))
            )

        return generate_value

    def generate_csv_line(index: int) -> dict:
        table = rng.choice(list(CSV_LAYOUTS))
        field_kinds = [
            f"bad {kind}" if rng.random() < 0.07 else kind
            for kind in CSV_LAYOUTS[table].split()
        ]
        text = ",".join(rng.choice(CSV_FIELDS[kind]) for kind in field_kinds)
        text = rng.choice([text] * 20 + ["", '"', text + ",", text.replace(",", ";")])
        metadata = {
            "line_id": 2**40 + index,
            "file_name": f"part{index // 90}.csv",
            "line_no": index % 90 + 1,
        }
        return {**metadata, "target_table": table, "line_text": text}

    actors = [f"Actor {number}" for number in range(5)] + [
        "Tavrin Belmosk",
        " tavrin belmosk ",
        "",
        " ",
        "😀",
        "\uff5e",
    ]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 31, 23, 59, 59),
        datetime(2024, 5, 31, 7),
    ]
    timestamps += [
        datetime(2024, 6, 1, 7, 5),
        datetime(2024, 6, 9, 12),
        datetime(2024, 9, 8, 0, 30),
    ]
    timestamps += [datetime(2024, 9, 8, 5, 30), None]
    cafe_rows = generate_rows(
        300,
        transaction_id=[-1, 1, 2, 3, 2**40],
        line_no=[1, 2],
        sold_at=timestamps,
        store_location=[None, "", "Quay", "quay"],
        product_category=[None, "Tea", "Coffee"],
        product=TEXTS,
        size=[None, "Small", "Large"],
        quantity=[None, -1, 0, 1, 2, INT_MAX],
        unit_price=[None, Decimal("0.00"), Decimal("2.55"), Decimal("999.99")],
    )
    delays = [
        timedelta(days=-3),
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
    ]

    return {
        "fact_sales": generate_rows(
            400,
            order_number=[None, "", "SO1", "so1", "SO2", "SO3", "SO9"],
            product_key=[None, -1, 2**40, *range(25)],
            customer_key=[None, -1, 2**40, *range(90)],
            order_date=DATES,
            shipping_date=DATES,
            due_date=[None],
            sales_amount=[
                None,
                None,
                -2500,
                -1,
                0,
                0,
                1,
                7,
                2500,
                2500,
                5000,
                5000,
                10000,
                INT_MAX,
                INT_MIN,
            ],
            quantity=[None, -1, 0, 1, 32767],
            price=[None, -3, 0, 1, 10],
        ),
        "dim_customers": generate_rows(
            90,
            customer_key=[-1, 2**40, *range(85)],
            customer_id=[None, 2**62],
            customer_number=[None, "K1"],
            first_name=TEXTS,
            last_name=[None, "", "b"],
            country=[None, "", "Peru", "peru"],
            marital_status=[None],
            gender=[None, "n/a"],
            birthdate=BIRTHDAYS,
            create_date=DATES,
        ),
        "dim_products": generate_rows(
            36,
            product_key=[-1, 2**40, *range(28)],
            product_name=TEXTS,
            category=[None, "", "Boats", "boats"],
            subcategory=[None, "Kayaks"],
            cost=[None, -1, 0, 99, 100, 500, 501, 1000, 1001],
        ),
        "export_lines": [generate_csv_line(index) for index in range(700)],
        "titles": generate_rows(
            200,
            show_id=["", "s" * 11, *(f"s{number}" for number in range(120))],
            type=[None, "Movie", "Movie", "Movie", "movie", "TV Show", "TV Show"],
            title=[None, "T", "😀" * 150, "t" * 151],
            director=list_generator(
                "Orvane Quilleth", " ORVANE QUILLETH JR", "Orvane  Quilleth", "", " "
            ),
            casts=lambda i: (
                list_generator(*actors, max_items=6)(i)
                if i % 2
                else f"X{i % 40}, X{i % 12}"
            ),
            country=list_generator(
                "India",
                "India",
                " india",
                "Indiana",
                "",
                "Peru",
                "Chile",
                "😀",
                "\uff5e",
                max_items=2,
            ),
            date_added=[
                *(
                    None,
                    "",
                    "January 14, 2020",
                    "January 15, 2020",
                    " MARCH 07, 2021 ",
                    "may 1, 2024",
                ),
                *(
                    "September 8, 2024",
                    "February 29, 2016",
                    "February 29, 2021",
                    "Mar 7, 2021",
                    "March  7, 2021",
                ),
                *(
                    "March 7, 21",
                    "March 7, 2021\n",
                    "March 7, 0000",
                    "March 7, 12021",
                    "June 1, 2099",
                    "July 4, 2018",
                ),
            ],
            release_year=[None, 2015, 2016, 2020, 2099],
            rating=[None, "", "7+", "ALL"],
            duration=[
                None,
                "",
                "99 min",
                "312 min",
                "0312 min",
                " 400 min",
                "5 Seasons",
                "6 Seasons",
                "6",
                "+7 x",
            ],
            listed_in=list_generator(
                "Documentaries", " Docu-DOCUMENTARIES", "Dramas", " Dramas ", ""
            ),
            description=[
                None,
                "",
                "A skilled chef",
                "line\nVIOLENCE",
                "k ill",
                "A quiet chef",
                "d" * 251,
            ],
        ),
        "layoffs": generate_rows(
            300,
            company=[
                *TEXTS,
                "Vantrolix",
                "VANTROLIX",
                " Vantrolix",
                "Vantrölix",
                *UNICODE_LOOKALIKES,
            ],
            location=[None, "Port"],
            industry=[
                None,
                None,
                None,
                "",
                "",
                " ",
                "crypto coins",
                "Crypto",
                "Post-Crypto",
                "Food",
                "😀",
                "\uff5e",
            ],
            total_laid_off=[None, None, -1, 0, 9, 500, INT_MAX],
            percentage_laid_off=[
                None,
                None,
                "",
                "1",
                " 1.00 ",
                "01",
                "1.",
                ".5",
                "0.5",
                "2.5",
                "1e1",
                "15%",
                "9\n",
            ],
            date=[
                None,
                "",
                "3/6/2023",
                " 03/06/2023 ",
                "9/8/2024",
                "2/29/2020",
                "2/29/2021",
                "3/6/23",
                "13/1/2022",
            ],
            stage=[None],
            country=[
                None,
                "United States..",
                "UNITED STATES of A.",
                " United States.",
                "U.A.E.",
            ],
            funds_raised_millions=[None, 1, 200],
        ),
        "inventory_raw": generate_rows(
            500,
            add_duplicates=False,
            source_row=lambda i: (i - 100) ** 5,
            category=[
                None,
                "",
                "Tea",
                "tea",
                "Rice",
                "😀",
                "\uff5e",
                "c" * 120,
                "c" * 121,
            ],
            name=[*TEXTS, "😀" * 150, "n" * 151],
            mrp=[None, 0, -999999, 1, 50000, 50001, 999999] * 3 + [1000000, INT_MIN],
            discount_percent=[None, -999, 0, 9, 10, 999] * 3 + [1000, INT_MIN],
            available_quantity=[None, -2, 0, 5, 1000],
            discounted_selling_price=[None, 0, -50, 50, 149, 999999] * 3 + [-1000000],
            weight_in_gms=[None, -1, 0, 99, 100, 1000, 1001, 5000, 5001, INT_MAX],
            out_of_stock=[None, "", "TRUE", "true", " TRUE", "False"],
            quantity=[None, 0, 1, 4],
        ),
        "job_postings": generate_rows(
            200,
            job_id=lambda i: (i - 20) * 2**33,
            job_title=[*TEXTS, *TEXTS, *(f"Role {number}" for number in range(40))],
            salary_year=[
                None,
                None,
                INT_MIN,
                -1,
                0,
                65535,
                65536,
                90000,
                90000,
                90000,
                INT_MAX,
            ],
            skills=list_generator(
                "SQL",
                " sql ",
                "nosql",
                "r",
                "",
                " ",
                "É",
                "é",
                "😀",
                "\uff5e",
                *"abcdefgh",
                max_items=9,
            ),
        ),
        "cafe_sales": [
            {
                **row,
                "received_at": (row["sold_at"] or datetime(2024, 1, 1))
                + rng.choice(delays),
            }
            for row in cafe_rows
        ],
        "retail_orders": generate_rows(
            300,
            order_line_id=lambda i: i * 2**33,
            order_date=[
                None,
                date(2013, 12, 31),
                date(2014, 1, 1),
                date(2016, 8, 14),
                date(2017, 12, 31),
            ],
            customer=TEXTS,
            state=[None, "", " Ohio ", "Ohio", "ohio"],
            category=[
                None,
                "",
                "Furniture",
                " Furniture",
                "furniture",
                "Office Supplies",
                "Technology",
            ],
            product=TEXTS,
            sales=[
                None,
                Decimal("-5.00"),
                Decimal("0.00"),
                Decimal("5.00"),
                Decimal("9999999999.99"),
            ],
            profit=[None, None, Decimal("-0.0001"), Decimal("1.0000")],
        ),
    }
