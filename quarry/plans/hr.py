"""HR jobs: department history, constraint checks and database-style imports.

Assignments carry validity periods; 9999-01-01 marks an open period and is
treated as an ordinary date.  Imports read the employee table in key ranges
and land it in a target folder, the way a relational export would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import relational as R
from quarry.operators.cleaning import Rule, check_constraints
from quarry.session import scratch_path
from quarry.sources import database as D
from quarry.sources.tables import read_table

# Parameters of the incremental import: key column and the last key already loaded.
CHECK_COLUMN = "emp_no"
LAST_VALUE = 1
# Parameters of the parallel import: key column and number of readers.
SPLIT_COLUMN = "emp_no"
READERS = 3

EMPLOYEE_RULES = [
    Rule("employees_not_null", "employees", "not_null"),
    Rule("employees_key", "employees", "unique", ["emp_no"]),
    Rule("employees_gender", "employees", "enum", ["gender"], values=["M", "F"]),
    Rule("dept_history_not_null", "dept_history", "not_null"),
    Rule("dept_history_key", "dept_history", "unique", ["emp_no", "dept_no"]),
    Rule("dept_history_employee", "dept_history", "foreign_key", ["emp_no"],
         ref_table="employees", ref_columns=["emp_no"]),
    Rule("dept_history_period", "dept_history", "violation", predicate="to_date < from_date"),
]


def current_department(spark: SparkSession, root: str) -> DataFrame:
    """Assignment rows matching both their employee's latest start and latest end."""
    history = read_table(spark, root, "dept_history")
    return R.current_assignment(history, "emp_no", "from_date", "to_date").select(
        "emp_no", "dept_no", "from_date", "to_date")


def latest_assignment_dates(spark: SparkSession, root: str) -> DataFrame:
    """Latest start and latest end date of each employee, taken independently."""
    history = read_table(spark, root, "dept_history")
    return A.latest_dates(history, "emp_no", "from_date", "to_date")


def employee_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared constraint of the employee and assignment tables."""
    tables = {"employees": read_table(spark, root, "employees"),
              "dept_history": read_table(spark, root, "dept_history")}
    return check_constraints(tables, EMPLOYEE_RULES)


def incremental_import_run(spark: SparkSession, root: str, last_value: int,
                           target: str) -> tuple[DataFrame, int]:
    """One incremental run: the rows it appended and the new mark read from the target."""
    employees = read_table(spark, root, "employees")
    appended, mark = D.import_incremental(spark, employees, target, CHECK_COLUMN, last_value)
    return appended.select(*employees.columns), mark


def employee_incremental_import(spark: SparkSession, root: str, last_value: int = LAST_VALUE,
                                target: str | None = None) -> DataFrame:
    """Append employees with a key above ``last_value`` to a target table; the appended rows."""
    target = target or scratch_path(spark, "employees_incremental")
    rows, _ = incremental_import_run(spark, root, last_value, target)
    return rows


def employee_parallel_import(spark: SparkSession, root: str, where=None,
                             readers: int = READERS, target: str | None = None) -> DataFrame:
    """Import the employee table by key range over several readers into a target table."""
    target = target or scratch_path(spark, "employees_import")
    employees = read_table(spark, root, "employees")
    return D.import_table(spark, employees, split_by=SPLIT_COLUMN, readers=readers,
                          where=where, target=target).select(*employees.columns)


def employee_cells(spark: SparkSession, root: str, family: str = "personal") -> DataFrame:
    """Employee rows as wide-column cells keyed by employee number."""
    return D.to_cells(read_table(spark, root, "employees"), "emp_no", family)


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employees whose current assignment (open-ended period) is in each department."""
    history = read_table(spark, root, "dept_history")
    current = R.current_assignment(history, "emp_no", "from_date", "to_date").where(
        F.col("to_date") == F.lit("9999-01-01").cast("date"))
    return current.groupBy("dept_no").agg(F.countDistinct("emp_no").alias("employees"))


# ------------------------------------------------------------ reference SQL

CURRENT_DEPARTMENT_SQL = """
    SELECT h.emp_no, h.dept_no, h.from_date, h.to_date FROM dept_history h
    JOIN (SELECT emp_no, max(from_date) AS mf, max(to_date) AS mt FROM dept_history GROUP BY emp_no) l
      ON h.emp_no = l.emp_no AND h.from_date = l.mf AND h.to_date = l.mt
"""

LATEST_ASSIGNMENT_DATES_SQL = """
    SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date
    FROM dept_history GROUP BY emp_no
"""

EMPLOYEE_CONSTRAINT_VIOLATIONS_SQL = """
    SELECT 'employees_not_null' AS rule, CAST(count(*) FILTER (WHERE emp_no IS NULL OR birth_date IS NULL
           OR first_name IS NULL OR last_name IS NULL OR gender IS NULL OR hire_date IS NULL) AS BIGINT) AS violations
    FROM employees
    UNION ALL SELECT 'employees_key', CAST(count(*) AS BIGINT)
    FROM (SELECT emp_no FROM employees GROUP BY emp_no HAVING count(*) > 1)
    UNION ALL SELECT 'employees_gender', CAST(count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) AS BIGINT)
    FROM employees
    UNION ALL SELECT 'dept_history_not_null', CAST(count(*) FILTER (WHERE emp_no IS NULL OR dept_no IS NULL
           OR from_date IS NULL OR to_date IS NULL) AS BIGINT) FROM dept_history
    UNION ALL SELECT 'dept_history_key', CAST(count(*) AS BIGINT)
    FROM (SELECT emp_no, dept_no FROM dept_history GROUP BY emp_no, dept_no HAVING count(*) > 1)
    UNION ALL SELECT 'dept_history_employee', CAST(count(*) AS BIGINT) FROM dept_history h
    WHERE h.emp_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_no = h.emp_no)
    UNION ALL SELECT 'dept_history_period', CAST(count(*) FILTER (WHERE to_date < from_date) AS BIGINT)
    FROM dept_history
"""

EMPLOYEE_INCREMENTAL_IMPORT_SQL = f"""
    SELECT * FROM employees WHERE emp_no > {LAST_VALUE}
"""

EMPLOYEE_PARALLEL_IMPORT_SQL = """
    SELECT * FROM employees
"""

EMPLOYEE_CELLS_SQL = """
    SELECT CAST(emp_no AS VARCHAR) AS row_key, 'personal' AS family, qualifier, value FROM (
        SELECT emp_no, 'birth_date' AS qualifier, CAST(birth_date AS VARCHAR) AS value FROM employees
        UNION ALL SELECT emp_no, 'first_name', first_name FROM employees
        UNION ALL SELECT emp_no, 'last_name', last_name FROM employees
        UNION ALL SELECT emp_no, 'gender', gender FROM employees
        UNION ALL SELECT emp_no, 'hire_date', CAST(hire_date AS VARCHAR) FROM employees
    ) WHERE value IS NOT NULL
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
    SELECT dept_no, CAST(count(DISTINCT emp_no) AS BIGINT) AS employees
    FROM ({CURRENT_DEPARTMENT_SQL}) WHERE to_date = DATE '9999-01-01' GROUP BY dept_no
"""
