"""Code tables: integer codes of the logs and the labels reports show.

The labels are Russian, as the portal's users read them. Label order
matters where a job takes the greatest label of an enrolment (binary order).
"""

from __future__ import annotations

UNKNOWN = "не определено"

# Education level (leveled): bachelor, master, specialist, doctoral.
EDUCATION_LEVEL = {1: "бакалавриат", 2: "магистратура", 3: "специалитет", 4: "аспирантура"}

# Funding basis (name_osno): state-funded, fee-paying.
EDUCATION_BASE = {1: "бюджет", 2: "контракт"}

# Funding labels of the weekly funding report; unknown codes read "not given".
FUNDING_REPORT = {1: "бюджет", 2: "контракт"}
FUNDING_REPORT_UNKNOWN = "не указано"

# Funding labels of the box plots and the decoded log view.
FUNDING_CHART = {1: "Бюджет", 2: "Контракт"}

# Final grade (namer_level): excellent, good, fair, failing.
GRADE_GROUPS = {5: "Отличники", 4: "Хорошисты", 3: "Троечники", 2: "Двоечники"}

# Year of study (kurs); other values read "<n> курс".
YEAR_OF_STUDY = {
    1: "1 курс (Бак/Спец)",
    2: "2 курс (Бак/Спец)",
    3: "3 курс (Бак/Спец)",
    4: "4 курс (Бак/Спец)",
    5: "5 курс (Спец)",
    6: "1 курс (Маг)",
    7: "2 курс (Маг)",
}
YEAR_SUFFIX = " курс"

# Capitalised education levels of the funnel chart.
FUNNEL_LEVELS = {1: "Бакалавриат", 2: "Магистратура", 3: "Специалитет", 4: "Аспирантура"}

# Funnel stages: number, label, counter whose mean is the stage value.
FUNNEL_STAGES = [
    (1, "Просмотры курса", "s_course_viewed"),
    (2, "Просмотры тестов", "s_q_attempt_viewed"),
    (3, "Отправка заданий", "s_a_submission_status_viewed"),
]

# Activity quartile of the mart: 1 low, 2 and 3 medium, 4 high.
ACTIVITY_CATEGORY = {1: "низкая", 2: "средняя", 3: "средняя", 4: "высокая"}
