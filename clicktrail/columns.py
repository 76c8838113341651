"""Key column names shared across the pipeline."""

DEVICE = "user_pseudo_id"

# Sessions use a composite key. Concatenating the columns would let device "a1" with
# session 23 collide with device "a" with session 123.
SESSION = [DEVICE, "session_key"]

# Maps each session identity type to its column.
IDENTITIES = {"device": DEVICE, "user": "user_id"}
