"""Small hand-made raw tables for behaviour tests (all values are made up for the tests)."""

import datetime as dt

from ticketlens.schemas import RAW_AGENTS, RAW_TICKETS

LOAD = dt.datetime(2016, 3, 2, 0, 0)

GOLDEN_AGENTS = [
    (1, "ana.lopez@example.com", 1990, 2, 28, LOAD),
    (2, "BO.CHEN@example.com", 2000, 2, 29, LOAD),
    (3, "cy.de.vries@example.com", 1985, 12, 1, LOAD),
]

# id, agent, date, issue type, category, priority, severity, score, days
GOLDEN_TICKETS = [
    ("T1", 1, "1/1/2016", "IT Request", "Hardware", "3 - High", "2 - Normal", 5, 3),
    ("T2", 1, "01/03/2016", "IT Request", "Hardware", "3 - High", "2 - Normal", 4, 0),
    ("T3", 2, "1/4/2016", "IT Request", "Hardware", "2 - Mid", "2 - Normal", 3, 4),
    ("T4", 2, "1/4/2016", "IT Request", "Hardware", "2 - Mid", "2 - Normal", 2, 7),
    ("T5", 1, "1/31/2016", "IT Error", "System", "0 - Unassiged", "3 - Mayor", 1, 8),
    ("T6", 2, "2/1/2016", "IT Error", "System", "1 - Low", "0 - Unclasified", None, 1),
    ("T7", 1, "3/1/2016", "IT Error", "Software", "1 - Low", "1 - Minor", 5, None),
    ("T8", 99, "2/2/2016", "IT Request", "Login Access", "3 - High", "4 - Urgent", 4, 0),
]


def tickets_df(spark, rows, employee=100, load=LOAD):
    data = [(t, a, employee, d, it, rc, p, s, sc, days, load) for t, a, d, it, rc, p, s, sc, days in rows]
    return spark.createDataFrame(data, RAW_TICKETS)


def agents_df(spark, rows):
    return spark.createDataFrame(rows, RAW_AGENTS)
