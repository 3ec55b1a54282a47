"""Round trip: feed rows written as landing CSV files (two layouts) read back by header name."""
import csv

from pyspark.sql import functions as F

from ledgerline.sources.csv_files import read_landing_csv

STANDARD = ["account_id", "customer_id", "type", "currency", "balance", "status", "opened_at", "branch_id"]
ALTERNATE = ["account_id", "customer_id", "type", "currency", "opened_at", "status", "branch_id"]


def write_file(path, header, rows):
    with open(path, "w", newline="") as fh:
        out = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        out.writerow(header)
        out.writerows(rows)


def test_layouts_bind_by_name_and_lines_are_numbered(spark, tmp_path):
    # made-up account lines; the second file uses the alternate layout without balance
    std = [["A-1", "C-1", "Checking", "USD", "$1,234.50", "ACTIVE", "2021-01-01", "B-1"],
           ["A-2", " c-2 ", "savings", "", "", "none", "5/5/2021 10:00", "B-04"],
           ["A-3", "C-3", "Loan", "EUR", "7", "CLOSED", "x", "B-4"]]
    alt = [["A-9", "C-9", "Credit", "GBP", "2020-02-02", "FROZEN", "B-9"],
           ["A-8", "C-8", 'Broker "x", Ltd', "USD", "2020-03-03", "ACTIVE", "B-8"]]
    write_file(tmp_path / "a1.csv", STANDARD, std)
    write_file(tmp_path / "a2.csv", ALTERNATE, alt)
    files = spark.createDataFrame([
        (str(tmp_path / "a1.csv"), "landing/accounts/a1.csv", ",".join(STANDARD)),
        (str(tmp_path / "a2.csv"), "landing/accounts/a2.csv", ",".join(ALTERNATE))],
        "path string, file_name string, header string")
    got = {(r.file_name, r.line_no): r for r in read_landing_csv(spark, files, "account").collect()}
    assert sorted(got) == [("landing/accounts/a1.csv", 2), ("landing/accounts/a1.csv", 3),
                           ("landing/accounts/a1.csv", 4), ("landing/accounts/a2.csv", 2),
                           ("landing/accounts/a2.csv", 3)]
    assert got[("landing/accounts/a1.csv", 2)].balance == "$1,234.50"
    assert got[("landing/accounts/a1.csv", 3)].customer_id == " c-2 "
    alt_row = got[("landing/accounts/a2.csv", 2)]
    assert (alt_row.balance, alt_row.status, alt_row.opened_at) == (None, "FROZEN", "2020-02-02")
    assert got[("landing/accounts/a2.csv", 3)].type == 'Broker "x", Ltd'


def test_unnamed_trailing_columns_are_dropped(spark, tmp_path):
    header = ["txn_id", "src_account_id", "dst_account_id", "amount", "currency", "channel", "ts", "status",
              "", "", ""]
    write_file(tmp_path / "t.csv", header, [["T-1", "A-1", "A-2", "5", "USD", "ATM", "2021-01-01T00:00:00", "OK",
                                             "", "", ""]])
    files = spark.createDataFrame([(str(tmp_path / "t.csv"), "t.csv", ",".join(header))],
                                  "path string, file_name string, header string")
    out = read_landing_csv(spark, files, "txn")
    assert out.columns == ["file_name", "line_no", "txn_id", "src_account_id", "dst_account_id", "amount",
                           "currency", "channel", "ts", "status"]
    assert out.where(F.col("txn_id") == "T-1").count() == 1
