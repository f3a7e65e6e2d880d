from textmill.cli import run

run()
