"""``python -m pitchside``: see :mod:`pitchside.cli`."""

from pitchside.cli import main

main()
