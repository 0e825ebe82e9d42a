"""The investment mart: cleaning, star schema, dashboard and analyses."""
