"""A small edge-case star schema built in the tests, with hand-computed expectations.

The rows are made up for the tests. Reporting date: 2024-06-30.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schema as S

AS_OF = dt.date(2024, 6, 30)


def d(text):
    return dt.date.fromisoformat(text) if text else None


def m(text):
    return Decimal(text) if text else None


VENDORS = [
    ("V1", "Acme", "IT", "APAC", 30, True, "Coupa"),
    ("V2", "Acme", "IT", "APAC", 30, True, "Other"),
    ("V3", "Borealis", "Freight", "EMEA", 60, False, "Legacy ERP"),
    ("V4", "Cobalt", "Freight", "EMEA", 45, False, "Coupa"),
    ("V5", "Dune", None, "AMER", None, False, None),
]

_INVOICES = """
I01,V1,Coupa,2024-05-31,2024-06-30,,1.00,Pending,APAC,PO
I02,V1,Coupa,2024-05-30,2024-06-29,,2.00,Pending,APAC,PO
I03,V1,Coupa,2024-05-01,2024-05-31,,4.00,Approved,APAC,PO
I04,V1,Coupa,2024-04-30,2024-05-30,,8.00,Disputed,APAC,PO
I05,V1,Coupa,2024-04-01,2024-05-01,,16.00,Pending,APAC,PO
I06,V1,Coupa,2024-03-31,2024-04-30,,32.00,Approved,APAC,PO
I07,V1,Coupa,2024-03-02,2024-04-01,,64.00,Pending,APAC,PO
I08,V1,Coupa,2024-03-01,2024-03-31,,128.00,Disputed,APAC,PO
I09,V5,Other,,,,,Pending,AMER,
I10,V3,Other,2024-01-10,2024-03-10,,500.00,Rejected,EMEA,PO
I11,V3,Other,2024-01-11,2024-03-11,,700.00,,EMEA,PO
I12,V1,Coupa,2023-12-15,2024-01-14,2024-01-04,100.00,Paid,APAC,PO
I13,V2,Other,2024-01-20,2024-02-19,2024-02-19,200.25,Paid,APAC,PO
I14,V3,Legacy ERP,2024-01-05,2024-03-05,2024-01-03,300.25,Paid,EMEA,PO
I15,V4,Legacy ERP,2024-04-10,2024-05-25,2024-06-04,50.00,Paid,EMEA,PO
I16,V4,Legacy ERP,2024-04-11,2024-05-26,,25.00,Paid,AMER,PO
I17,,Other,2024-04-12,2024-05-12,2024-05-01,40.00,Paid,AMER,PO
"""


def _invoice(line):
    f = [x if x != "" else None for x in line.split(",")]
    return (f[0], f[1], f[2], d(f[3]), d(f[4]), d(f[5]), m(f[6]), f[7], f[8], f[9])


INVOICES = [_invoice(line) for line in _INVOICES.strip().splitlines()]

_APPROVALS = """
P1,APAC,Coupa,2024-01-01,2024-01-08,7,7,Manager
P2,APAC,Coupa,2024-01-31,2024-02-08,8,7,Manager
P3,APAC,Coupa,2024-01-15,,,7,Manager
P4,EMEA,Other,2024-02-01,2024-02-10,9,10,VP
P5,EMEA,Other,2024-02-02,2024-02-17,15,7,MD
P6,EMEA,Other,2024-02-29,2024-03-03,3,,MD
P7,AMER,Coupa,2024-02-05,,,7,Director
"""


def _int(text):
    return int(text) if text is not None else None


def _approval(line):
    f = [x if x != "" else None for x in line.split(",")]
    return (f[0], f[1], f[2], d(f[3]), d(f[4]), _int(f[5]), _int(f[6]), f[7],
            dt.datetime(2024, 3, 1))


APPROVALS = [_approval(line) for line in _APPROVALS.strip().splitlines()]


def frames(spark):
    vendor_schema = S.VENDOR_MASTER
    vendors = spark.createDataFrame([v + (dt.datetime(2024, 1, 1),) for v in VENDORS],
                                    vendor_schema)
    invoices = spark.createDataFrame(INVOICES, S.INVOICES)
    approvals = spark.createDataFrame(APPROVALS, S.APPROVAL_LOG)
    return vendors, invoices, approvals
