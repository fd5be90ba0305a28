"""Files and tables whose headers differ from the standard names."""

import pytest
from pricelab.sources.feed_files import load_feed_files
from pricelab.sources.io import QUOTE_HEADERS, read_quotes_csv


def test_quote_file_keeps_its_texts(spark, tmp_path):
    # Made-up quotes with the characters that CSV has to quote.
    values = {"STATE": " Goa ", "District Name": 'a "b", c', "Market Name": "two\r\nlines\n", "Commodity": "Onion",
              "Variety": "", "Grade": "FAQ", "Min_Price": "1.5", "Max_Price": "", "Modal_Price": "1e3", "Price Date": "1/2/2024"}
    quoted = ['"' + v.replace('"', '""') + '"' for v in values.values()]
    text = ",".join(["Extra", *values]) + "\n" + ",".join(["x", *quoted]) + "\n"
    (tmp_path / "quotes.csv").write_bytes(text.encode())
    row = read_quotes_csv(spark, str(tmp_path / "quotes.csv")).first()
    got = {h: row[f] for h, f in QUOTE_HEADERS.items()}
    assert got == values | {"Variety": None, "Min_Price": 1.5, "Max_Price": None, "Modal_Price": 1000.0}
    (tmp_path / "short.csv").write_text("STATE,Commodity\nGoa,Onion\n")
    with pytest.raises(ValueError, match="Modal_Price"):
        read_quotes_csv(spark, str(tmp_path / "short.csv"))


def test_each_feed_file_has_its_own_headers(spark, tmp_path, caplog):
    # Made-up deliveries: stored names, drifted names, and one without a modal price.
    for month, text in {"2024-02": "arrival_date,commodity,modal_price,district\n1/2/2024, Onion ,10,D\n",
                        "2024-03": "Arrivals (Tonnes),Modal Price,Arrival Date,Commodity,District Name,Market Name\n1,,2/3/2024,Rice,D,M\n",
                        "2024-01": "Arrival Date,Commodity\n1/1/2024,Rice\n"}.items():
        (tmp_path / f"landing_month={month}").mkdir()
        (tmp_path / f"landing_month={month}" / "part.csv").write_text(text)
    rows = {r.landing_month: tuple(r)[1:] for r in load_feed_files(spark, str(tmp_path)).collect()}
    assert rows == {"2024-02": (" Onion ", "1/2/2024", "10", None, None, None, "D"),
                    "2024-03": ("Rice", "2/3/2024", None, None, None, None, "M")}
    assert "2024-01" in caplog.text and "modal_price" in caplog.text
