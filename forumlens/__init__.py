"""forumlens: Spark jobs that turn a Q&A community's data dump into per-user activity profiles.

The library stages the dump's users, posts, comments and badges, computes per-user activity
features (post counts, recency, badge flags, monthly comment rates), joins them onto the users,
checks the result, and publishes it to files and a database. It also cleans vehicle position
reports, keeps the profile current from streams, and offers reporting, graph, sketch and
model jobs over the same tables.

Every job is a DataFrame plan: Spark decides the physical strategy, and nothing is collected to
the driver except small, bounded reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
