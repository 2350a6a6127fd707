"""Generate a small, fully synthetic book of business with frequent data quality issues.

Values are sampled from short lists, so ties, zero divisors, years with no activity, leap days,
nulls and duplicate IDs all occur many times within a few hundred rows.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import utc, write_tables

_LINES = (
    ["Auto"] * 6 + ["General Liability"] * 4 + ["Homeowners", "auto", "Auto ", "", None]
)
_STATES = ["TX", "TX", "TX", "CA", "CA", "tx", "", None]
_STATUSES = ["Closed"] * 5 + ["Open"] * 2 + ["Reopened", "closed", None]
_TYPES = ["OPEN"] * 2 + ["PAYMENT"] * 5 + ["CLOSE"] * 3 + ["REOPEN", " CLOSE", None]
_YEARS = [2019, 2020, 2020, 2022, 2023, 2024, 2025, 2025]
_EDGE_DAYS = [
    date(2020, 2, 29),
    date(2021, 2, 28),
    date(2023, 12, 31),
    date(2025, 12, 31),
]

# Synthetic feed values, deliberately malformed.
_BAD_DATES = [
    "2026-02-30",
    "2026-7-4",
    "1899-12-31",
    "01/02/2026",
    "2026-01-05\n",
    "２026-01-05",
]
_BAD_TYPES = ["CLOſE", "PAID", "\tOPEN", "OPEN CLOSE"]
_BAD_AMOUNTS = ["$5", "1,50", "NaN", "1e3", "1.", ".5", "+4", "1.234", "1" * 13]
_BAD_AMOUNTS += ["５", "7\n", "\N{NO-BREAK SPACE}7"]
_BAD_YEARS = ["24", "2027", "1899", "2025.0", "+202"]


class _RandomRowGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def day(self) -> date:
        if self.random() < 0.15:
            return self.choice([*_EDGE_DAYS, date(2026, 1, 1)])
        return date(self.choice(_YEARS), 1, 1) + timedelta(self.randrange(365))

    def after(self, start: date) -> date:
        return start + timedelta(
            self.choice([-3, 0, 0, 1, 365, 366, *self.sample(range(900), 8)])
        )

    def instant(self):
        """Return a timestamp, often just after New Year UTC (still the prior year in some zones)."""
        start = utc(f"{self.choice([*_YEARS, 2026])}-01-01 00:00:00")
        return start + timedelta(minutes=self.choice([0, 30, self.randrange(60_000)]))

    def amount(self) -> float | None:
        noisy = [
            0.1 + 0.2,
            1.1 * 3,
            self.randrange(2_000_000) / 100,
            self.randrange(90_000) / 100,
        ]
        return self.or_null(
            self.choice([0.0, 0.0, 0.01, 100.0, -100.0, 25_000.0, *noisy])
        )

    def parent(self) -> int | None:
        """Return a skewed foreign key: a third share one hot key, and some are orphaned or null."""
        return self.or_null(
            1 if self.random() < 0.33 else self.randrange(1, self.size + 4)
        )

    def versions(self, num_keys: int, make_row) -> list[dict]:
        """Generate one to three versions of each ID, some with exact duplicates."""
        rows = {}
        for key in range(1, num_keys + 1):
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                created_at = self.instant()
                rows[key, created_at] = make_row(key) | {"created_at": created_at}
        return self.with_copies(list(rows.values()))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicated_rows = [
            row for row in rows for _ in range(self.choice([1] * 8 + [2, 5]))
        ]
        return self.sample(duplicated_rows, len(duplicated_rows))

    def terms(self) -> dict:
        return {
            "policy_holder_id": self.or_null(5_000_000_000),
            "line_of_business": self.choice(_LINES),
            "state": self.choice(_STATES),
            "annual_premium": self.amount(),
        }

    def policy(self, key: int) -> dict:
        start = self.day()
        return self.terms() | {
            "policy_id": key,
            "effective_date": self.or_null(start),
            "exposure_end_date": self.or_null(
                self.choice([self.after(start), date(2025, 12, 31)])
            ),
            "active_years": self.or_null(self.randrange(-1, 8)),
            "is_lapsed": self.or_null(self.random() < 0.5),
        }

    def premium(self, key: int) -> dict:
        earned_date = self.day()
        return {
            "premium_id": key,
            "policy_id": self.parent(),
            "earned_period": self.choice([earned_date.replace(day=1), earned_date]),
            "earned_year": earned_date.year,
            "earned_days": self.or_null(self.randrange(0, 32, 5)),
            "earned_premium": self.amount(),
            "line_of_business": self.choice(_LINES),
            "state": self.choice(_STATES),
        }

    def accident(self, key: int) -> dict:
        accident_date = self.day()
        return {
            "claim_id": key,
            "policy_id": self.parent(),
            "accident_date": accident_date,
            "report_date": self.or_null(self.after(accident_date)),
            "accident_year": accident_date.year - (self.random() < 0.1),
            "line_of_business": self.choice(_LINES),
        }

    def claim(self, key: int) -> dict:
        row = self.accident(key)
        closed_date = self.after(row["report_date"] or row["accident_date"])
        return row | {
            "state": self.choice(_STATES),
            "status": self.choice(_STATUSES),
            "closed_date": self.choice([closed_date, closed_date, closed_date, None]),
        }

    def truth(self, key: int) -> dict:
        outcome = {
            "is_reported": self.or_null(self.random() < 0.8),
            "ultimate_loss": self.amount(),
        }
        return self.accident(key + 2) | outcome

    def event(self, key: int) -> dict:
        event_date = self.day()
        return {
            "transaction_id": key,
            "claim_id": self.parent(),
            "transaction_date": event_date,
            "transaction_year": {2021: 2020, 2026: 2025}.get(
                event_date.year, event_date.year
            ),
            "transaction_type": self.choice(_TYPES),
            "paid_amount": self.amount(),
            "case_reserve_change": self.choice(
                [self.amount(), -(self.amount() or 0.0)]
            ),
            "accident_year": self.or_null(
                max(event_date.year - self.randrange(-1, 5), 2018)
            ),
            "line_of_business": self.choice(_LINES),
        }

    def delivery(self, key: int) -> dict:
        def maybe_corrupt(valid_value: str, invalid_values: list[str]) -> str | None:
            if self.random() < 0.08:
                return self.choice([*invalid_values, "", None])
            return self.choice([valid_value, valid_value, f" {valid_value}  "])

        amounts = ["0", "-0", "12.5", "-300.25", "007", "9999.99"]
        return {
            "feed_id": key,
            "batch_date": date(2026, self.randrange(1, 5), 28),
            "transaction_id": self.or_null(
                self.randrange(5 * self.size, 8 * self.size)
            ),
            "claim_id": self.parent(),
            "transaction_date": maybe_corrupt(self.day().isoformat(), _BAD_DATES),
            "transaction_type": maybe_corrupt(
                self.choice(["OPEN", "payment", "ReOpen"]), _BAD_TYPES
            ),
            "paid_amount": maybe_corrupt(self.choice(amounts), _BAD_AMOUNTS),
            "case_reserve_change": maybe_corrupt(self.choice(amounts), _BAD_AMOUNTS),
            "accident_year": maybe_corrupt(str(self.randrange(2016, 2027)), _BAD_YEARS),
            "line_of_business": maybe_corrupt(
                self.choice(["Auto", "Commercial Property"]), ["auto"]
            ),
            "created_at": self.instant(),
        }

    def images(self) -> list[dict]:
        terms_pool = [self.terms() for _ in range(4)] + [dict.fromkeys(self.terms())]
        date_pool = [self.day() for _ in range(12)] + _EDGE_DAYS
        return [
            self.choice(terms_pool)
            | {
                "change_id": key,
                "policy_id": self.parent() or 2,
                "change_date": self.choice(date_pool),
                "is_lapsed": self.or_null(False),
                "created_at": self.instant(),
            }
            for key in range(4 * self.size)
        ]

    def policy_fact(self, key: int) -> dict:
        years_to_lapse = self.choice([None, 0, 1, 1, 2, 4, 9])
        facts = {
            "policy_id": key,
            "effective_date": self.day(),
            "years_to_lapse": years_to_lapse,
        }
        return self.terms() | facts

    def claim_fact(self, key: int) -> dict:
        def make_installment() -> dict | None:
            fraction = self.choice(
                [0.0, 0.25, 0.25, 0.7, 1.0, -0.1, self.random(), self.random()]
            )
            weight = self.choice([1, 1, 2, 7, 0, -3, 2**31 - 1])
            installment = {
                "fraction": self.or_null(fraction),
                "weight": self.or_null(weight),
            }
            return self.or_null(installment)

        accident_date = self.day()
        report_date = self.after(accident_date)
        settle_date = self.after(report_date)
        reopen_date = self.after(settle_date)
        reopen_fields = {
            "reopen_date": self.or_null(reopen_date),
            "reclose_date": self.choice(
                [self.after(reopen_date), self.after(reopen_date), None]
            ),
            "reopen_loss_cents": self.or_null(self.choice([5, 0, -300, 123_457])),
        }
        return (reopen_fields if self.random() < 0.4 else {}) | {
            "claim_id": key * 3_000_000_019,
            "policy_id": self.parent(),
            "accident_date": accident_date,
            "report_date": report_date,
            "settle_date": self.or_null(settle_date),
            "base_loss_cents": self.choice(
                [0, 1, 5, -7, 100_000, 999_983, 9_000_000_001]
            ),
            "adequacy": self.choice([0.5, 0.8, 1.0, 1.5, 2.25, 0.0]),
            "payment_plan": self.or_null(
                [make_installment() for _ in range(self.randrange(9))]
            ),
        }


def write(output_dir: Path, seed: int, size: int = 80) -> str:
    """Write all input tables to ``output_dir``, with ``size`` policies and ``size`` claims."""
    generator = _RandomRowGenerator(seed, size)
    ledger = generator.versions(6 * size, generator.event)
    restated = generator.versions(size // 4, lambda key: generator.event(key * 30))
    unchanged = [row for row in ledger if row["transaction_id"] % 3]
    return write_tables(
        output_dir,
        {
            "policies": generator.versions(size, generator.policy),
            "premiums": generator.versions(4 * size, generator.premium),
            "claims": generator.versions(size, generator.claim),
            "claim_transactions": ledger,
            "claims_truth": generator.versions(size, generator.truth),
            "prior_transactions": unchanged + restated,
            "ledger_feed": [generator.delivery(key) for key in range(4 * size)],
            "claim_updates": generator.versions(
                size // 2, lambda key: generator.claim(key * 3)
            ),
            "policy_changes": generator.with_copies(generator.images()),
            "policy_facts": [generator.policy_fact(key) for key in range(1, size + 1)],
            "claim_facts": [
                generator.claim_fact(key) for key in range(1, 2 * size + 1)
            ],
        },
    )
