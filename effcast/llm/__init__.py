"""Operators that turn raw text into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables.  Nothing else in the library imports this
package.  Code that runs in Python workers travels with the task.
"""

from effcast.tasks import ship_by_value

ship_by_value(__name__)
