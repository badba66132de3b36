"""Sample payload builders for tests. All names and numbers are synthetic."""


def profile(character_id=1, name="Ána", realm="Old Fen", **overrides):
    """Build a complete profile payload with optional field overrides."""
    named_fields = {
        "gender": "Female",
        "faction": "Dawn",
        "race": "Elf",
        "character_class": "Mage",
        "active_spec": "Ice",
        "guild": "Moths",
    }
    numeric_fields = {
        "level": 60,
        "achievement_points": 100,
        "last_login_timestamp": 5,
        "average_item_level": 9,
        "equipped_item_level": 8,
    }
    nested_fields = {field: {"name": value} for field, value in named_fields.items()}
    return {
        "id": character_id,
        "name": name,
        "realm": {"slug": realm},
        **nested_fields,
        **numeric_fields,
        **overrides,
    }


def make_fights_payload(fights=(), friendlies=(), enemies=()):
    """Build the body of a ``fights`` response."""
    return {
        "fights": list(fights),
        "friendlies": list(friendlies),
        "enemies": list(enemies),
    }


def fight(start_ms, end_ms, **overrides):
    """Build a boss fight with the given start and end times in milliseconds."""
    return {
        "id": 1,
        "start_time": start_ms,
        "end_time": end_ms,
        "boss": 7,
        "difficulty": 3,
        "name": "Keeper",
        **overrides,
    }


def player(actor_id, name="Ana", **overrides):
    """Build a friendly actor with all player fields populated."""
    return {
        "id": actor_id,
        "guid": 50,
        "name": name,
        "type": "Mage",
        "icon": "ice",
        "server": "Fen",
        **overrides,
    }


def events(*rows):
    """Build the body of an ``events`` response from ``(timestamp, source_id, amount)`` tuples."""
    return {
        "events": [
            {"timestamp": timestamp, "sourceID": source_id, "amount": amount}
            for timestamp, source_id, amount in rows
        ]
    }
