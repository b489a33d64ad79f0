"""Reading export files from disk: per-file line numbers survive files cut into many splits.

The files are made up for the test and written under the session's work folder.
"""

import os

import pytest
from cardledger.session import fresh_folder
from cardledger.sources import exports


def write_files(spark, files: dict[str, list[str]]) -> str:
    folder = fresh_folder(spark, "exports").removeprefix("file:")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_users_and_cards_exports_bind_by_position(spark, tiny_splits):
    users = ["Person,Current Age,Retirement Age,Birth Year,Birth Month,Gender,Address,Apartment,City,State,Zipcode,Latitude,Longitude,Per Capita Income - Zipcode,Yearly Income - Person,Total Debt,FICO Score,Num Credit Cards"]
    users += [f'Person {i},{30 + i},65,{1980 + i},{i % 12 + 1},Female,"{i} Main St, Unit 2",,Alder,CA,{10000 + i}.0,40.1,-70.2,$100,$200,$0,700,{i % 5}' for i in range(30)]
    cards = ["User,CARD INDEX,Card Brand,Card Type,Card Number,Expires,CVV,Has Chip,Cards Issued,Credit Limit,Acct Open Date,Year PIN last Changed"]
    cards += [f"{i},0,Visa,Debit,40000012345{i:05d},0{i % 9 + 1}/2022,123,YES,1,$1000,01/2010,2015" for i in range(30)]
    ufolder = write_files(spark, {"users.csv": users})
    cfolder = write_files(spark, {"cards.csv": cards})
    u = {r["line_no"]: r for r in exports.read_users_csv(spark, ufolder).collect()}
    assert sorted(u) == list(range(1, 31))
    assert u[1]["person"] == "Person 0" and u[1]["address"] == "0 Main St, Unit 2" and u[1]["apartment"] is None
    assert u[30]["current_age"] == 59 and u[30]["zipcode"] == "10029.0" and u[30]["latitude"] == 40.1
    c = exports.read_cards_csv(spark, cfolder).collect()
    assert len(c) == 30 and {r["user_id"] for r in c} == set(range(30))
    assert all(r["card_number"].startswith("40000012345") for r in c)
