"""Small feed files built by the tests.

All names, codes and readings are made up for the tests.  Lines are given
without their CRLF, as the feed-line table holds them.
"""

from __future__ import annotations

from datetime import datetime

FULL = [
    '01101,"06000","0600001","ホッカイドウ","アシ","イチマチ","北海道","亜市","一町",0,0,1,0,0,0',
    '01101,"06000","0600002","ホッカイドウ","アシ","ニマチ","北海道","亜市","二町",0,0,0,1,0,0',
    '01101,"06000","0600002","ホッカイドウ","アシ","サンマチ","北海道","亜市","三町",0,0,0,1,0,0',
    '13101,"10000","1000001","トウキョウト","イク","ヨンマチ","東京都","伊区","四町""東"",西",1,0,0,0,0,0',
    '13101,"10000","1000002","トウキョウト","イク","","東京都","伊区","",0,1,0,0,0,0',
]

# A kana update, an insert, and a key that is also deleted.
ADD = [
    '01101,"06000","0600001","ホッカイドウ","アシ","イッチョウ","北海道","亜市","一町",0,0,1,0,1,5',
    '13101,"10000","1000003","トウキョウト","イク","ゴマチ","東京都","伊区","五町",0,0,0,0,1,2',
    '01101,"06000","0600002","ホッカイドウ","アシ","ミマチ","北海道","亜市","三町",0,0,0,1,1,5',
]

# The shared key, a key with an empty town, and an unknown key.
DEL = [
    '01101,"06000","0600002","ホッカイドウ","アシ","サンマチ","北海道","亜市","三町",0,0,0,1,2,6',
    '13101,"10000","1000002","トウキョウト","イク","","東京都","伊区","",0,1,0,0,2,6',
    '47201,"99999","9999999","オキナワケン","ウシ","ロクマチ","沖縄県","宇市","六町",0,0,0,0,2,6',
]

ARRIVED = datetime(2025, 9, 2, 6, 0, 0)


def feed_rows(files: dict[str, list[str]], arrived: datetime = ARRIVED) -> list[tuple]:
    """Rows of the feed-line table for whole files delivered at ``arrived``."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for number, line in enumerate(lines, start=1):
            rows.append((name, number, offset, line, arrived))
            offset += len(line.encode("utf-8")) + 2
    return rows


def feed_frame(spark, files: dict[str, list[str]], arrived: datetime = ARRIVED):
    from yubinflow.schemas import FEED_LINE_SCHEMA

    return spark.createDataFrame(feed_rows(files, arrived), FEED_LINE_SCHEMA)


def month_files(add=ADD, dele=DEL, yymm: str = "2508") -> dict[str, list[str]]:
    return {f"utf_add_{yymm}.csv": list(add), f"utf_del_{yymm}.csv": list(dele)}
