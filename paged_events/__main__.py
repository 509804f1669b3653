import sys

from paged_events.cli import main

sys.exit(main())
