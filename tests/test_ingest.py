"""Landed-file routing, selection, parsing and audit."""

import datetime as dt
import os

import pytest
from starforge.sources.feeds import PAYMENTS


# Made-up payment lines covering each parsing rule.
BAD_AND_GOOD = [
    ("1;BRL;ADYEN;CREDIT_CARD;20220101;tok_a;Y;N;100.50", "staged"),
    ("payment_id;currency_code;gateway_code;payment_method;payment_date;token_customer;is_credit;is_debit;amount", "malformed"),
    ("20;BRL;ADYEN", "malformed"),
    ("2;BRL;ADYEN;CASH;20220101;tok;Y;N;1.0;extra", "malformed"),
    ("3;BRL;ADYEN;CASH;20220101;tok;Y;N;1,5", "malformed"),
    ('4;BRL;ADYEN;CASH;20220101;"a;""b""";Y;N;2', "staged"),
    ("5;BRL;NA;CASH;20220101;tok;Y;N;NaN", "staged"),
    ("", "blank"),
    ("\r", "blank"),
    ("6;BRL;ADYEN;CASH;20220230;tok;true;N;3\r", "staged"),
    ("99999999999999999999;BRL;ADYEN;CASH;20220101;tok;Y;N;1", "malformed"),
    ("7; BRL;adyen;Cash ;20220101;tok;Y;N;-0.5", "staged"),
    ('8;BRL;"unterminated;CASH;20220101;tok;Y;N;1', "malformed"),
    ("+9;BRL;;;-20220101;;Y;N;", "staged"),
]


def test_drop_folder_batch_read(spark, scratch):
    from starforge.sources.files import read_feed_folder

    # Made-up drop folder with a feed file, an upper-case name and a subfolder.
    for rel, text in (("payments/a.csv", "1;BRL;ADYEN;CASH;20220101;t;Y;N;1\nbad\n"),
                      ("payments/B.CSV", "2;BRL;ADYEN;CASH;20220101;t;Y;N;1\n"),
                      ("payments/sub/c.csv", "3;BRL;ADYEN;CASH;20220101;t;Y;N;1\n")):
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    got = sorted((r.file_path, r.line_no, r.outcome, r.payment_id)
                 for r in read_feed_folder(spark, scratch, PAYMENTS).collect())
    assert got == [("payments/a.csv", 1, "staged", 1), ("payments/a.csv", 2, "malformed", None)]
